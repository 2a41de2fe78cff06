import datetime as dt

from pages import PI_ROWS, assessments, billing, full_page, page, panel, property_info

from parcelkit import schemas
from parcelkit.operators.records import route_outcomes
from parcelkit.plans.tax_run import tax_outcomes

BASE = "https://tax-inquiry.example.org/parcel/view/"
T0 = dt.datetime(2024, 2, 5, 8, 0, 0)


def run_df(spark, cases):
    """cases: list of (account, year, township, html or None). Page url from the cleaned id."""
    listing, pages = [], []
    for i, (account, year, town, html) in enumerate(cases):
        listing.append((i + 1, year, account, town, "OWNER", "ADDR"))
        if html is not None:
            clean = "".join(ch for ch in (account or "") if ch.isdigit() or ch == "X")
            pages.append((100 + i, f"{BASE}{clean}/{year}", T0 + dt.timedelta(hours=i), 200, html))
    ldf = spark.createDataFrame(listing, schemas.LISTING)
    pdf = spark.createDataFrame(pages, schemas.PAGES)
    return tax_outcomes(ldf, pdf).orderBy("row_idx")


def run(spark, cases):
    return run_df(spark, cases).collect()


def errors(spark, cases):
    return [r["error"] for r in run(spark, cases)]


def test_accepted_record_fields(spark):
    rows = run(spark, [("01-00.0-100-000", "2022", "01", full_page())])
    r = rows[0]
    assert r["error"] is None
    assert (r["parcel_address"], r["sale_status"], r["property_class"], r["tax_status"]) == (
        "12 MAIN ST", "Not Sold", "0040", "Taxable",
    )
    assert (r["net_taxable"], r["tax_rate"], r["total_tax"], r["township"], r["acreage"]) == (
        "157,759", "6.9000", "10,885.37", "ALDER RIDGE", "0.02",
    )
    assert (r["homesite_val"], r["dwelling_val"], r["dept_rev_val"]) == ("42,596", "63,087", "105,683")
    assert (r["total_billed"], r["total_unpaid"]) == ("7,062.84", "0.00")
    assert (r["owner"], r["owner_address"]) == ("DOE, JANE & ROE, RICHARD", "9 ELM RD")


def test_each_failure_code(spark):
    no_dollar = [row[:] for row in PI_ROWS]
    no_dollar[4][2] = "<b>Total Tax</b> 10,885.37"
    short_pi = PI_ROWS[:5]
    cases = [
        ("01-00.0-100-001", "20x2", "01", full_page()),  # bad year
        (None, "2022", "01", None),  # no id
        ("01-00.0-100-002", "2022", "01", None),  # no page
        ("01-00.0-100-003", "2022", "01", full_page(pi=property_info(no_dollar))),
        ("01-00.0-100-004", "2022", "01", full_page(billing=None)),
        ("01-00.0-100-005", "2022", "01", full_page(billing=billing(n_rows=5))),
        ("01-00.0-100-006", "2022", "01", full_page(assess=assessments(dwelling_header="Dwelin"))),
        ("01-00.0-100-007", "2022", "01", full_page(pi=property_info(short_pi))),
        ("01-00.0-100-008", "2022", "01", full_page(billing=None, owners=None)),
        ("01-00.0-100-009", "2022", "01", page()),  # busy page without panels
    ]
    assert errors(spark, cases) == [
        "bad_key",
        "bad_key",
        "page_missing",
        "label_missing:total_tax",
        "panel_missing:total_billed",
        "cell_missing:total_unpaid",
        "column_missing:dwelling_val",
        "cell_missing:township",
        "panel_missing:total_billed",
        "panel_missing:parcel_address",
    ]


def test_empty_assessment_cell_is_accepted_as_null(spark):
    df = run_df(spark, [("01-00.0-100-010", "2022", "01", full_page(assess=assessments(homesite="")))])
    rows = df.collect()
    assert rows[0]["error"] is None and rows[0]["homesite_val"] is None
    recs, _ = route_outcomes(df)
    assert recs.collect()[0]["homesite_val"] is None


def test_stale_panel_loses_and_tableless_panel_is_skipped(spark):
    html = full_page(
        assess=assessments(homesite="1") + "\n" + assessments(homesite="2") + panel("Billing", "<p>none</p>")
    )
    rows = run(spark, [("01-00.0-100-011", "2022", "01", html)])
    assert rows[0]["error"] is None and rows[0]["homesite_val"] == "2" and rows[0]["total_billed"] == "7,062.84"


def test_other_townships_are_not_in_the_worklist(spark):
    rows = run(spark, [("01-00.0-100-012", "2022", "1", full_page()), ("01-00.0-100-013", "2022", " 06 ", full_page())])
    assert len(rows) == 1 and rows[0]["line_no"] == 2


def test_latest_usable_fetch_wins_regardless_of_landing_order(spark):
    listing = spark.createDataFrame([(1, "2022", "01-00.0-100-014", "01", "O", "A")], schemas.LISTING)
    url = f"{BASE}01000100014/2022"
    old = full_page(billing=billing(unpaid="$5.00"))
    new = full_page(billing=billing(unpaid="$0.00"))
    pages = spark.createDataFrame(
        [
            (2, url, T0 + dt.timedelta(days=2), 200, new),
            (3, url, T0 + dt.timedelta(days=1), 200, old),  # landed late
            (3, url, T0 + dt.timedelta(days=1), 200, old),  # landed twice
            (4, url, T0 + dt.timedelta(days=3), 503, None),
        ],
        schemas.PAGES,
    )
    r = tax_outcomes(listing, pages).collect()[0]
    assert r["page_id"] == 2 and r["total_unpaid"] == "0.00"


def test_typed_records(spark):
    recs, rejects = route_outcomes(run_df(spark, [("01-00.0-100-015X", " 2022", "01", full_page())]))
    r = recs.collect()[0]
    assert r["parcel_number"] == "01000100015X" and r["year"] == 2022
    assert str(r["net_taxable"]) == "157759.00" and str(r["tax_rate"]) == "6.900000"
    assert str(r["total_tax"]) == "10885.37" and str(r["acreage"]) == "0.0200"
    assert rejects.count() == 0


def test_rerun_into_same_folder_supersedes_without_deleting(spark):
    import os
    import tempfile

    from helpers import data

    from parcelkit.plans.tax_run import run_tax_job
    from parcelkit.sources.tables import read_listing, read_pages

    folder = data("sf0.001")
    out = tempfile.mkdtemp(prefix="rerun-") + "/run"
    first = run_tax_job(spark, read_listing(spark, folder), read_pages(spark, folder), out_dir=out)
    n_first = first.records.count()
    files_before = {os.path.join(d, f) for d, _, fs in os.walk(out) for f in fs}
    second = run_tax_job(spark, read_listing(spark, folder), read_pages(spark, folder), out_dir=out)
    files_after = {os.path.join(d, f) for d, _, fs in os.walk(out) for f in fs}
    assert files_before <= files_after
    assert second.records.count() == n_first
    assert sorted(r["row_idx"] for r in second.records.collect()) == sorted(r["row_idx"] for r in first.records.collect())
