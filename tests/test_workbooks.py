import datetime as dt
import io
import os
import tempfile
import zipfile

import pyarrow as pa
import pytest

from ledgerline.sources.inputs import load_purchases

NS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
REL = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"


def _sheet(rows):
    out = []
    for r, cells in rows:
        xml = "".join(cells)
        out.append(f'<row r="{r}">{xml}</row>')
    return f'<?xml version="1.0"?><worksheet {NS}><sheetData>{"".join(out)}</sheetData></worksheet>'


def _write(path, sheets, tables, shared, styles=None):
    """sheets: [(name, xml)], tables: {sheet index: (name, ref)}."""
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        z.writestr("xl/workbook.xml", f'<?xml version="1.0"?><workbook {NS}><sheets>'
                   + "".join(f'<sheet name="{n}" sheetId="{i}" r:id="rId{i}"/>' for i, (n, _) in enumerate(sheets, 1))
                   + "</sheets></workbook>")
        z.writestr("xl/_rels/workbook.xml.rels", '<?xml version="1.0"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   + "".join(f'<Relationship Id="rId{i}" Type="{REL}/worksheet" Target="worksheets/sheet{i}.xml"/>' for i in range(1, len(sheets) + 1))
                   + "</Relationships>")
        z.writestr("xl/sharedStrings.xml", f'<?xml version="1.0"?><sst {NS}>' + "".join(f"<si><t>{s}</t></si>" for s in shared) + "</sst>")
        if styles:
            z.writestr("xl/styles.xml", f'<?xml version="1.0"?><styleSheet {NS}>{styles}</styleSheet>')
        for i, (_, xml) in enumerate(sheets, 1):
            z.writestr(f"xl/worksheets/sheet{i}.xml", xml)
        for i, (name, ref) in tables.items():
            z.writestr(f"xl/tables/table{i}.xml", f'<?xml version="1.0"?><table {NS} id="{i}" name="{name}" displayName="{name}" ref="{ref}"/>')
            z.writestr(f"xl/worksheets/_rels/sheet{i}.xml.rels",
                       f'<?xml version="1.0"?><Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                       f'<Relationship Id="rIdT" Type="{REL}/table" Target="../tables/table{i}.xml"/></Relationships>')
    with open(path, "wb") as fh:
        fh.write(buf.getvalue())


def _c(ref, value, kind="inlineStr"):
    if kind == "s":
        return f'<c r="{ref}" t="s"><v>{value}</v></c>'
    if kind == "n":
        return f'<c r="{ref}"><v>{value}</v></c>'
    return f'<c r="{ref}" t="inlineStr"><is><t>{value}</t></is></c>'


PURCHASE_HEAD = ["Num.CMD", "Date.CMD", "Supplier", "Code Produit", "Produit", "QTY", "Montant HT", "Taxe", "Montant TTC"]


def _purchases(path, table=None, sheet="PurchasesRaw", head=PURCHASE_HEAD):
    """One made-up purchase line with number cells and dates under two formats."""
    cells = [_c("A2", "POL/1"), '<c r="B2" s="2"><v>45293.5</v></c>', _c("C2", "SARL Nord"), _c("D2", "LAP.1"), _c("E2", "Laptop"),
             _c("F2", "2", "n"), _c("G2", "1.5E3", "n"), _c("H2", "285", "n"), _c("I2", "1785", "n")]
    later = ['<c r="B3" s="1"><v>45294</v></c>', _c("D3", "LAP.2"), '<c r="F3" s="3"><v>3</v></c>']
    xml = _sheet([(1, [_c(f"{'ABCDEFGHI'[i]}1", h) for i, h in enumerate(head)]), (2, cells), (3, later)])
    maps = _sheet([(1, [_c("A1", "ProductPrefix"), _c("B1", "Category")]), (2, [_c("A2", "LAP"), _c("B2", "OWN")])])
    kinds = _sheet([(1, [_c("A1", "TypeAchatCode"), _c("B1", "TypeAchatLabel")]), (2, [_c("A2", "POL"), _c("B2", "Local")])])
    styles = ('<numFmts count="2"><numFmt numFmtId="170" formatCode="dd\\/mm\\/yyyy hh:mm"/><numFmt numFmtId="171" formatCode="0 &quot;days&quot;"/></numFmts>'
              '<cellXfs count="4"><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="170"/><xf numFmtId="171"/></cellXfs>')
    tables = {1: (table, "A1:I3")} if table else {}
    _write(path, [(sheet, xml), ("tblProductCategoryMap", maps), ("Map_TypeAchat", kinds)], tables, [], styles)


@pytest.mark.parametrize("place", [{"table": "PurchasesRaw", "sheet": "x"}, {"sheet": "tblPurchasesRaw"}, {"table": "tblPurchasesRaw", "sheet": "y"}])
def test_purchases_with_typed_cells_and_own_maps(spark, tmp_path, place):
    _purchases(str(tmp_path / "a.xlsx"), **place)
    staged, labels = load_purchases(spark, workbook_root=str(tmp_path))
    first, second = staged.orderBy("source_row").collect()
    assert (first.date_cmd, second.date_cmd) == (dt.date(2024, 1, 2), dt.date(2024, 1, 3))
    assert (first.qty, first.amount_ht, first.amount_ttc, second.qty) == (2.0, 1500.0, 1785.0, 3.0)
    assert first.category == "OWN" and first.supplier_name == "Nord"
    assert [tuple(r)[:2] for r in labels.collect()] == [("POL", "Local")]


def test_workbooks_without_lines_or_columns_are_refused(spark, tmp_path):
    _purchases(str(tmp_path / "a.xlsx"), head=[*PURCHASE_HEAD[:-1], "Total"])
    with pytest.raises(Exception, match="Montant TTC"):
        load_purchases(spark, workbook_root=str(tmp_path))[0].count()
    other = tmp_path / "other"
    other.mkdir()
    _write(str(other / "b.xlsx"), [("Notes", _sheet([(1, [_c("A1", "x")])]))], {}, [])
    with pytest.raises(Exception, match="holds none of"):
        load_purchases(spark, workbook_root=str(other))[0].count()


def test_no_purchases_is_an_empty_table(spark):
    staged, _ = load_purchases(spark, "none")
    assert staged.count() == 0 and "date_key" in staged.columns
