"""Loading one text file with its layout.  All members are made up for this test."""

import datetime as dt
import json
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from feedlake.layout import MEMBER_FIELDS
from feedlake.operators import quality
from feedlake.operators.validate import field_columns
from feedlake.plans.configured import LoadConfig, load_configured
from feedlake.plans.feed import FeedJob
from feedlake.plans.medallion import LoadFolders, load_text
from feedlake.session import new_run_folder

# name, width, rule, its values
FIELDS = [("member", 6, "required", None), ("group", 4, "required", None), ("sex", 1, "list", ["M", "F"]), ("country", 3, "list", ["USA", "CAN"]), ("phone", 10, "regex", "^[0-9]{10}$"), ("joined", 10, "date", None), ("nick", 5, "optional", None)]
GOOD = ("m1", "g1", "F", "CAN", "5550001111", "2024-02-29", "Zoé")


def changed(**values):
    return [values.get(name, value) for (name, *_), value in zip(FIELDS, GOOD)]


def layout(of=FIELDS):
    fields, at = [], 1
    for name, width, rule, values in of:
        fields.append({"fieldName": name, "position": at, "length": width, "validationType": rule, "validationValues": values, "reactionCode": f"bad {name}", "reactionType": "Reject Record"})
        at += width
    return {"clientName": "made up", "memberFileLayout": [{"recordType": "member", "fields": fields}]}


def test_one_file_with_its_layout_and_date_columns(spark, tmp_path):
    no_group = changed(group="")
    wrong = changed(group="", country="BAC", phone="555000AAAA")
    rows = [no_group, GOOD, GOOD, changed(nick=""), no_group, no_group, changed(group="", sex="X"), wrong, [*wrong[:5], "2024-01-41", ""]]
    (tmp_path / "members.txt").write_text("".join("".join(v.ljust(f[1]) for v, f in zip(row, FIELDS)) + "\n" for row in rows), encoding="utf-8")
    (tmp_path / "layout.json").write_text(json.dumps(layout(), indent=1))
    out = LoadFolders.under(new_run_folder(spark, "text"))
    gold = load_text(spark, str(tmp_path / "members.txt"), str(tmp_path / "layout.json"), ["joined"], out).collect()
    assert [(r.member, r.joined) for r in gold] == [("m1", dt.date(2024, 2, 29))] * 3
    bronze = spark.read.parquet(out.bronze).orderBy("line_no").collect()
    assert [r.reaction_type for r in bronze] == ["Reject", *["Load"] * 3, *["Reject"] * 5]
    assert [r.validation_status for r in bronze][6:] == ["bad sex", "bad phone", "bad joined"]


def test_a_file_that_is_no_layout(spark, tmp_path):
    (tmp_path / "layout.json").write_text("{}")
    with pytest.raises(ValueError, match="not a valid layout"):
        load_text(spark, str(tmp_path), str(tmp_path / "layout.json"), [], LoadFolders.under(str(tmp_path / "out")))


def write_feed(folder, files, fields=FIELDS, **entries):
    """Text files, a layout and a configuration for them; returns the configuration's path."""
    (folder / "in").mkdir(parents=True)
    for i, rows in enumerate(files):
        text = "".join("".join(v.ljust(f[1]) for v, f in zip(row, fields)) + "\n" for row in rows)
        (folder / "in" / f"{i}.txt").write_text(text, encoding="utf-8")
    (folder / "layout.json").write_text(json.dumps(layout(fields)))
    config = {"input_file_path": f"{folder}/in", "file_layout_path": f"{folder}/layout.json", "output_paths": {c: f"{folder}/out/{c}" for c in ("bronze", "silver", "gold")}}
    (folder / "config.json").write_text(json.dumps(config | entries, indent=1))
    return str(folder / "config.json")


def texts(df):
    return sorted(tuple(map(str, r)) for r in df.drop("delivery_id", "line_no").collect())


def test_a_configured_load_does_not_depend_on_files(spark, tmp_path):
    rows = [GOOD, changed(sex="X"), changed(member="m2", joined="2024-1-1"), GOOD, changed(member="m3")]
    one = load_configured(spark, write_feed(tmp_path / "one", [rows], date_columns=["joined"]))
    path = write_feed(tmp_path / "many", [rows[:1], rows[1:2], [], rows[2:]], date_columns=["joined"])
    many = load_configured(spark, path)
    assert dict(many.dtypes)["joined"] == "date" and dict(many.dtypes)["phone"] == "string"
    before = texts(many)
    assert texts(one) == before and len(before) == 3
    assert texts(load_configured(spark, path)) == before
    metrics = spark.read.parquet(f"{tmp_path}/many/out/metrics")
    assert sorted(r.lines for r in metrics.collect()) == [1, 1, 3]
    assert spark.read.json(f"{tmp_path}/many/out/documents").where("member = 'm3'").first().joined == "2024-02-29T00:00:00.000Z"


def test_configurations_with_faults(spark, tmp_path):
    path = write_feed(tmp_path / "a", [[GOOD]], date_columns=["joined", "left"])
    with pytest.raises(ValueError, match="doesn't have: left"):
        load_configured(spark, path)
    paths = {c: f"s3://b/{c}" for c in ("bronze", "silver", "gold")}
    assert LoadConfig.parse(json.dumps({"input_file_path": "a", "file_layout_path": "b", "output_paths": paths})).out.audit == "s3://b/audit"
    for text, name in (("{}", "output_paths"), ("[]", "output_paths"), (json.dumps({"output_paths": paths}), "input_file_path"), (json.dumps({"output_paths": {"bronze": "x"}}), "silver")):
        with pytest.raises(ValueError, match=name):
            LoadConfig.parse(text)


def test_fields_named_like_own_columns(spark, tmp_path):
    names = ["line_no", "violations", "Delivery_ID", "a.b", "A_b", "value", "a_b"]
    fields = [(name, *rest) for name, (_, *rest) in zip(names, FIELDS)]
    columns = ["field_line_no", "field_violations", "field_Delivery_ID", "field_a_b", "A_b", "field_value", "field_a_b_2"]
    gold = load_configured(spark, write_feed(tmp_path, [[GOOD, changed(sex="")]], fields))
    assert gold.columns == ["delivery_id", "line_no", *columns] and [tuple(r)[2:] for r in gold.collect()] == [GOOD]
    assert spark.read.parquet(f"{tmp_path}/out/audit").first().field == "Delivery_ID"
    assert field_columns(MEMBER_FIELDS) == {f: f for f in MEMBER_FIELDS}


def test_one_odd_layout_among_tables(spark, data_dir):
    job = FeedJob.read(spark, f"{data_dir}/odd")
    good = job.bronze.count()
    odd = layout([(name, *rest) for name, (_, *rest) in zip(["line_no", "MEMBERID", "violations", "x y", "value", "layout_id", ""], FIELDS)])
    row = job.tables.layouts.limit(1).withColumns({"layout_id": F.lit(777).cast("long"), "layout_json": F.lit(json.dumps(odd))})
    tables = replace(job.tables, layouts=job.tables.layouts.unionByName(row))
    assert FeedJob(tables).bronze.count() == good
    assert 777 in FeedJob(tables).catalog.valid
    assert {r.field for r in quality.field_failure_counts(FeedJob(tables).judged, job.usable, FeedJob(tables).validator).collect()} <= set(MEMBER_FIELDS)


def test_folders_of_many_deliveries_are_listed_by_few_tasks(spark, tmp_path):
    spark.conf.unset("spark.sql.sources.parallelPartitionDiscovery.parallelism")
    for n in range(70):
        (tmp_path / f"text/delivery_id={n}").mkdir(parents=True)
        (tmp_path / f"text/delivery_id={n}/lines.txt").write_text("x\n")
    (tmp_path / "layout.json").write_text("{}")
    spark.sparkContext.setJobGroup("listing", "listing")
    try:
        with pytest.raises(ValueError, match="not a valid layout"):
            load_text(spark, f"{tmp_path}/text", f"{tmp_path}/layout.json", None, LoadFolders.under(f"{tmp_path}/out"))
        status = spark.sparkContext.statusTracker()
        stages = [status.getStageInfo(s) for j in status.getJobIdsForGroup("listing") for s in status.getJobInfo(j).stageIds]
        assert max(s.numTasks for s in stages if s) <= 64
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
