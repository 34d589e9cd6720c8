"""Sales, purchasing, inventory and gross-margin analytics as Spark jobs.

The package turns raw sales and purchase extracts (text exactly as typed into
spreadsheets or exported as CSV) into a cleaned star schema, a moving-average
cost inventory ledger, monthly margins, quality reports and the analyses that
sit on top of them.  Every job is a DataFrame transformation, so Catalyst plans
it and the work spreads over the cluster.

Subpackages:

* ``sources``   – readers for extract tables, CSV folders and workbooks; sinks.
* ``functions`` – column expressions that clean and derive fields.
* ``operators`` – DataFrame-to-DataFrame building blocks (staging, dimensions,
  facts, ledger, quality checks, analyses, report model).
* ``plans``     – composed jobs over a folder of raw tables (warehouse build,
  audits, exports) with the entry points users call.
* ``streaming`` – file-stream staging and incremental ledger refresh.
"""

__version__ = "0.1.0"
