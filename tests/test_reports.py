"""Reports of one run at sf0.01 against brute-force pandas versions over the same outputs."""

import math
from decimal import Decimal

import pandas as pd
import pytest
from helpers import data
from helpers import rows_of
from pyspark.sql import functions as F

from parcelkit.functions.text import clean_parcel_id
from parcelkit.operators.html_reader import read_panels
from parcelkit.plans import queries as q
from parcelkit.sources.tables import read_listing

@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request):
    return data(request.param)


@pytest.fixture(scope="module")
def run(spark, folder):
    return q.tax_run(spark, folder)


@pytest.fixture(scope="module")
def records(run):
    return run.records.toPandas()


@pytest.fixture(scope="module")
def distinct(records):
    return records.sort_values("row_idx").groupby(["parcel_number", "year"], as_index=False).last()


def pdrows(df, cols):
    return rows_of([dict(zip(cols, [None if (isinstance(v, float) and math.isnan(v)) else v for v in r])) for r in df[cols].itertuples(index=False)], cols)


def sdrows(sdf):
    return rows_of([r.asDict() for r in sdf.collect()], sdf.columns)


def test_records_and_rejects_cover_the_worklist_once(spark, run, folder):
    work = q.worklist(spark, folder)
    rec = {r[0] for r in run.records.select("row_idx").collect()}
    rej = {r[0] for r in run.rejects.select("row_idx").collect()}
    assert not rec & rej
    assert rec | rej == {r[0] for r in work.select("row_idx").collect()}
    assert run.records.count() + run.rejects.count() == work.count()


def test_rejects_keep_raw_year_and_parcel(spark, run, folder):
    rej = run.rejects.toPandas().set_index("row_idx")
    work = q.worklist(spark, folder).toPandas().set_index("row_idx")
    joined = rej.join(work, rsuffix="_w")
    assert (joined["year"].fillna("<null>") == joined["year_w"].fillna("<null>")).all()


def test_tax_totals(spark, distinct, folder):
    def dsum(s):
        s = [v for v in s if v is not None and not (isinstance(v, float) and math.isnan(v))]
        return sum(s, Decimal(0)) if s else None

    g = distinct.groupby(["township", "year"], dropna=False)
    want = g.agg(
        n_parcels=("parcel_number", "nunique"),
        sum_net_taxable=("net_taxable", dsum),
        sum_total_tax=("total_tax", dsum),
        sum_total_billed=("total_billed", dsum),
        sum_total_unpaid=("total_unpaid", dsum),
    ).reset_index()
    got = q.tax_totals_by_township_year(spark, folder)
    assert sdrows(got) == pdrows(want, got.columns)


def test_unpaid_parcels(spark, distinct, folder):
    d = distinct[distinct.total_unpaid.notna() & (distinct.total_unpaid > 0)].copy()
    d["unpaid_share"] = [
        float(u) / float(b) if b is not None and b == b and b != 0 else None for u, b in zip(d.total_unpaid, d.total_billed)
    ]
    got = q.unpaid_parcels(spark, folder)
    assert sdrows(got) == pdrows(d, got.columns)


def test_year_over_year_and_owner_changes(spark, distinct, folder):
    prev = distinct.assign(year=distinct.year + 1)
    j = distinct.merge(prev, on=["parcel_number", "year"], suffixes=("", "_p"))
    j["prev_total_tax"] = j["total_tax_p"]
    j["change"] = [a - b if a is not None and b is not None else None for a, b in zip(j.total_tax, j.prev_total_tax)]
    got = q.year_over_year_tax(spark, folder)
    assert sdrows(got) == pdrows(j, got.columns)

    def key(o):
        return None if o is None else " ".join(o.upper().split())

    j["prev_owner"] = j["owner_p"]
    ch = j[[key(a) != key(b) for a, b in zip(j.owner, j.prev_owner)]]
    got = q.owner_changes(spark, folder)
    assert sdrows(got) == pdrows(ch, got.columns)


def test_owner_portfolios_and_class_mix(spark, distinct, folder):
    d = distinct.copy()
    d["owner_key"] = [None if o is None else " ".join(o.upper().split()) for o in d.owner]
    d = d[d.owner_key.notna() & (d.owner_key != "")]
    want = d.groupby(["year", "owner_key"]).agg(
        n_parcels=("parcel_number", "nunique"),
        sum_net_taxable=("net_taxable", lambda s: sum((v for v in s if v is not None), Decimal(0))),
        sum_total_tax=("total_tax", lambda s: sum((v for v in s if v is not None), Decimal(0))),
    ).reset_index()
    got = q.owner_portfolios(spark, folder)
    assert sdrows(got) == pdrows(want, got.columns)
    mix = distinct.groupby(["township", "year", "property_class"], dropna=False).agg(n_parcels=("parcel_number", "nunique")).reset_index()
    got = q.class_mix_by_township(spark, folder)
    assert sdrows(got) == pdrows(mix, got.columns)


def test_township_codes(spark, records, folder):
    towns = pd.read_parquet(data("sf0.01") + "/townships.parquet")
    names = {n.strip().lower(): c for c, n in zip(towns.township_code, towns.township_name)}
    want = records.assign(township_code=[None if t is None else names.get(t.strip().lower()) for t in records.township])
    got = q.record_township_codes(spark, folder)
    assert sdrows(got) == pdrows(want, got.columns)
    assert got.where("township_code IS NULL").count() < got.count()


def test_reject_reasons_and_coverage(spark, run, folder):
    rej = run.rejects.toPandas()
    rej["code"] = rej.error.str.split(":").str[0]
    rej["field"] = [e.split(":", 1)[1] if ":" in e else None for e in rej.error]
    rej["p"] = [p if p else None for p in rej.parcel]
    want = rej.groupby(["code", "field"], dropna=False).agg(n_rejects=("error", "size"), n_parcels=("p", "nunique")).reset_index()
    got = q.reject_reasons(spark, folder)
    assert sdrows(got) == pdrows(want, got.columns)
    cov = q.coverage_by_township(spark, folder).collect()
    assert all(r["n_accepted"] + r["n_rejected"] == r["n_rows"] for r in cov)
    assert sum(r["n_rows"] for r in cov) == run.outcomes.count()


def test_tax_quartiles_approx_rank_bound(spark, distinct, folder):
    got = q.tax_quartiles_by_township_approx(spark, folder).collect()
    for r in got:
        vals = sorted(v for v in distinct[(distinct.township == r["township"]) & (distinct.year == r["year"])].total_tax if v is not None)
        n = len(vals)
        assert r["n"] == n
        for qq, v in ((0.25, r["p25"]), (0.5, r["p50"]), (0.75, r["p75"])):
            target = math.ceil(qq * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert any(abs(k - target) <= max(1, 0.01 * n) for k in ranks)


def test_distinct_parcels_approx_bound(spark, folder):
    cleaned = F.nullif(clean_parcel_id("account_number"), F.lit("")).alias("p")  # its own tests fix its values
    lst = read_listing(spark, folder).select("line_no", "township_code", cleaned).toPandas()
    lst["code"] = [None if c is None else c.strip() for c in lst.township_code]
    want = lst.groupby("code", dropna=False).agg(n=("line_no", "size"), d=("p", "nunique"))
    for r in q.distinct_parcels_approx(spark, folder).collect():
        w = want.loc[r["township_code"] if r["township_code"] is not None else float("nan")] if r["township_code"] is not None else want[want.index.isna()].iloc[0]
        assert r["n_lines"] == w["n"]
        assert abs(r["n_parcels_approx"] - w["d"]) <= max(0.05 * w["d"], 1 if w["d"] < 20 else 0)


def test_profile_records_against_pandas(spark, records, folder):
    got = {r["column_name"]: r for r in q.profile_records(spark, folder).collect()}
    for c in ["net_taxable", "total_tax", "year"]:
        s = pd.to_numeric(records[c].dropna().astype(float))
        assert got[c]["count"] == len(s)
        assert (got[c]["p25"], got[c]["p50"], got[c]["p75"]) == pytest.approx(tuple(s.quantile([0.25, 0.5, 0.75])))
        assert got[c]["std"] == pytest.approx(s.std())
    vc = records["township"].value_counts()
    assert got["township"]["freq"] == vc.max() and got["township"]["n_unique"] == len(vc)


def test_exports_read_back(spark, records, folder):
    text = q.export_records_csv(spark, folder)
    assert text.count() == len(records)
    typed = q.read_back_records(spark, folder)
    want = records.drop(columns=["row_idx"]).map(lambda v: None if v == "" else v)
    assert sdrows(typed) == pdrows(want, typed.columns)


def test_sample_is_seeded_and_exact(spark, records, folder):
    a = sorted(r["row_idx"] for r in q.sample_records(spark, folder).collect())
    b = sorted(r["row_idx"] for r in q.sample_records(spark, folder).collect())
    assert a == b and len(a) == min(7, len(records))


def test_batch_progress_law(spark, run, folder):
    rows = q.batch_progress(spark, folder).collect()
    assert len(rows) == 10 and all(r["processed"] == r["accepted"] + r["rejected"] for r in rows)
    assert rows[-1]["cum_processed"] == run.outcomes.count()


def test_page_panels_against_direct_reading(spark, folder):
    pages = pd.read_parquet(folder + "/parcel_pages.parquet").dropna(subset=["html"]).drop_duplicates("page_id")
    want = []
    for pid, html in zip(pages.page_id, pages.html):
        for p in read_panels(html):
            want.append((pid, p["panel_idx"], p["title"], p["has_table"], len(p["rows"]) if p["has_table"] else None))
    got = [tuple(r) for r in q.page_panels(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    inv = {r["title"]: r for r in q.panel_title_inventory(spark, folder).collect()}
    assert sum(r["n_panels"] for r in inv.values()) == len(want)


def test_page_tables_last_usable_title_wins(spark, folder):
    pages = pd.read_parquet(folder + "/parcel_pages.parquet").dropna(subset=["html"]).drop_duplicates("page_id")
    want = {}
    for pid, html in zip(pages.page_id, pages.html):
        for p in read_panels(html):
            if p["has_table"] and p["title"] is not None:
                want[(pid, p["title"])] = p["panel_idx"]
    got = {(r["page_id"], r["title"]): r["panel_idx"] for r in q.page_tables(spark, folder).collect()}
    assert got == want
    cells = q.page_table_cells(spark, folder)
    assert cells.where("row = -1 AND text IS DISTINCT FROM header").count() == 0


def test_tax_computation_check(spark, distinct, folder):
    from decimal import ROUND_HALF_UP

    want = []
    for r in distinct.itertuples(index=False):
        if r.net_taxable is None or r.tax_rate is None or r.total_tax is None:
            want.append((r.parcel_number, r.year))
            continue
        exp = (r.net_taxable * r.tax_rate / 100).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        if abs(r.total_tax - exp) > Decimal("0.01"):
            want.append((r.parcel_number, r.year))
    got = [(r["parcel_number"], r["year"]) for r in q.tax_computation_check(spark, folder).collect()]
    assert sorted(got) == sorted(want)
