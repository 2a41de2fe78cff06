"""Owner groups and the multi-year study against plain versions, on made-up rows and the odd tables."""

import itertools
import random
import re
from collections import defaultdict
from decimal import Decimal

from helpers import data
from pyspark.sql import functions as F

from parcelkit import schemas
from parcelkit.operators import study
from parcelkit.operators.archive import one_record_per_key, type_archive
from parcelkit.operators.owners import owner_groups
from parcelkit.plans import queries as q

FOLDER = data("odd")


def key(text):
    return re.sub(r"\s+", " ", text.upper()).strip() if text is not None else None


def plain_groups(records):
    """``records`` are ``(owner, address, parcel)``."""
    held = [(key(o), key(a), p) for o, a, p in records if key(o)]
    group = {o: {o} for o, _, _ in held}
    by_address = defaultdict(list)
    for owner, address, _ in held:
        if address:
            by_address[address].append(owner)
    for owners in by_address.values():
        for other in owners[1:]:
            merged = group[owners[0]] | group[other]
            for member in merged:
                group[member] = merged
    parcels = defaultdict(set)
    for owner, _, parcel in held:
        parcels[owner].add(parcel)
    return sorted((o, min(g), len(g), len(set().union(*(parcels[m] for m in g)))) for o, g in group.items())


def test_owner_groups(spark):
    # Owners and addresses made up for the test: a long chain, a shared agent, and random ones.
    rnd = random.Random(2)
    rows = [(f"Link {i:02}", f"{i + step} Chain St", f"c{i}") for i in range(20) for step in (0, 1)]
    rows += [(f"client {i}", " 1 agent  Way", f"a{i % 7}") for i in range(40)]
    rows += [(f"Owner {rnd.randrange(80)}", f"{rnd.randrange(90)} Oak", f"p{rnd.randrange(60)}") for _ in range(90)]
    rows += [("alone", None, "x"), ("ALONE ", "", "y"), ("second\tone", "  ", "x"), (None, "1 Oak", "z"), (" ", "2 Oak", "z"), ("straße", "9 ß", "q")]
    records = spark.createDataFrame(rows, "owner string, owner_address string, parcel_number string")
    assert sorted(map(tuple, owner_groups(records).collect())) == plain_groups(rows)
    assert owner_groups(records.limit(0)).count() == 0


def test_owner_groups_of_the_refreshed_run(spark):
    records = one_record_per_key(q.refreshed_run(spark, FOLDER).records)
    rows = [tuple(r) for r in records.select("owner", "owner_address", "parcel_number").collect()]
    assert sorted(map(tuple, q.owner_groups(spark, FOLDER).collect())) == plain_groups(rows)


def test_study_takes_the_run_first_then_what_the_archive_agrees_on(spark):
    run = [tuple(r) for r in one_record_per_key(q.refreshed_run(spark, FOLDER).records).select(*schemas.RECORD_COLUMNS).collect()]
    want = {r[:2]: (*r, "run", []) for r in run}
    values = defaultdict(lambda: [set() for _ in schemas.RECORD_COLUMNS[2:]])
    for row in type_archive(q.restore_archive_ids(spark, FOLDER)).collect():
        if row.parcel_number and row.year is not None and row[:2] not in want:
            for seen, value in zip(values[row[:2]], row[2:], strict=True):
                value = value.strip() if isinstance(value, str) else value
                seen |= {value} - {None, ""}
    for parcel_year, fields in values.items():
        conflicts = [name for name, seen in zip(schemas.RECORD_COLUMNS[2:], fields, strict=True) if len(seen) > 1]
        want[parcel_year] = (*parcel_year, *(min(s) if len(s) == 1 else None for s in fields), "archive", conflicts)
    got = q.multi_year_records(spark, FOLDER)
    assert got.schema == schemas.STUDY
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want.values(), key=repr)


def test_one_year_reads_only_its_files(spark):
    for records in (q.multi_year_records(spark, FOLDER), q.tax_run(spark, FOLDER).records):
        plan = records._sc._jvm.PythonSQLUtils.explainString(records.where("year = 2022")._jdf.queryExecution(), "formatted")
        assert re.search(r"PartitionFilters: \[.*year.* = 2022", plan)


STUDY_COLUMNS = "parcel_number string, year int, property_class string, township string, acreage decimal(12,4), total_unpaid decimal(18,2), owner string"


def made_up_study():
    """Parcels made up for the test, with gaps, missing classes and missing amounts."""
    rnd = random.Random(4)
    for parcel in range(60):
        for year in rnd.sample(range(2015, 2024), rnd.randrange(1, 9)):
            yield (
                f"{parcel}", year, rnd.choice(["A", "B", "b", "", None]), rnd.choice([" first", "FIRST", "Second", "other", None]),
                rnd.choice([None, Decimal("1.5000")]), rnd.choice([None, Decimal("0.00"), Decimal("-1.00"), Decimal("2.25"), Decimal("3.00")]), rnd.choice(["x ", None, "y"]),
            )


def test_land_use_changes(spark):
    rows = list(made_up_study())
    codes = {"FIRST": "01", "SECOND": "02"}
    classes = {(r[0], r[1]): r[2] for r in rows if r[2]}
    want = defaultdict(list)
    for parcel, year, now, township, acreage, *_ in rows:
        if now and (parcel, year - 1) in classes:
            want[codes.get((township or "").strip().upper()), year, classes[parcel, year - 1], now].append(acreage)
    sums = {k: (len(v), sum(a for a in v if a) if any(v) else None) for k, v in want.items()}
    townships = spark.createDataFrame([("01", "First "), ("02", "SECOND"), ("03", "second")], schemas.TOWNSHIPS)
    got = study.land_use_changes(spark.createDataFrame(rows, STUDY_COLUMNS), townships).collect()
    assert {tuple(r[:4]): tuple(r[4:]) for r in got} == sums and len(got) == len(sums)


def test_unpaid_streaks(spark):
    rows = list(made_up_study())
    owing = {(r[0], r[1]): r for r in rows if r[5] and r[5] > 0}
    want = []
    for parcel, year in owing:
        if (parcel, year - 1) not in owing:
            streak = list(itertools.takewhile(lambda k: k in owing, ((parcel, y) for y in itertools.count(year))))
            want.append((parcel, year, streak[-1][1], len(streak), sum(owing[k][5] for k in streak), owing[streak[-1]][6]))
    got = study.unpaid_streaks(spark.createDataFrame(rows, STUDY_COLUMNS))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)
    assert got.agg(F.sum("sum_unpaid")).first()[0] == sum(r[5] for r in owing.values())
