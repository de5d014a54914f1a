"""CSV scan and the submission writer."""

from pyspark.sql import functions as F

from wayfarer.sources.csv import csv_scan, read_session_exports, write_submission_csv


def test_each_id_is_in_one_file_in_rank_order(spark, tmp_path):
    rows = spark.range(300).select(F.concat(F.lit("u"), F.col("id") % 60).alias("id"),
                                   (F.col("id") / 60).cast("int").alias("rank"))
    rows = rows.withColumn("country", F.concat("id", F.lit("-"), "rank")).repartition(13, "country")
    path = write_submission_csv(rows, str(tmp_path / "sub"))
    back = csv_scan(spark, path).select("*", F.input_file_name().alias("file")).toPandas()
    assert list(back.columns[:2]) == ["id", "country"] and len(back) == 300
    for key, group in back.groupby("id"):
        assert group["file"].nunique() == 1
        assert group["country"].tolist() == [f"{key}-{rank}" for rank in range(5)]
        assert group.index.tolist() == list(range(group.index[0], group.index[0] + 5))


def test_damaged_records_of_exports_are_set_aside(spark, tmp_path):
    # Made-up export with awkward text, two damaged records and an empty field.
    header = "user_id,action,action_type,action_detail,device_type,secs_elapsed,logged_at"
    time = "2014-01-02T03:04:05.678901"
    records = [f'u1,"a, ""b"" \\","line\none",  out er ,NA,1.5,{time}', f'u2,null,"",,x,n/a,{time}', "u3,,t,d,x,2.0",
               f'u4,é🙂,t,d,x,,{time}', f"u5,a,t,d,x,3.0,{time},more", "u6,a,t,d,x,4.0,yesterday"]
    for i, part in enumerate((records[:3], records[3:])):
        (tmp_path / f"{i}.csv").write_text("\n".join([header, *part]) + "\n", encoding="utf-8")
    quarantine = str(tmp_path / "aside")
    found = read_session_exports(spark, str(tmp_path / "*.csv"), quarantine).collect()
    sound = sorted(tuple(r)[:6] for r in found if r["problem"] is None)
    assert sound == [("u1", 'a, "b" \\', "line\none", "  out er ", "NA", 1.5), ("u4", "é🙂", "t", "d", "x", None)]
    assert {str(r["logged_at"]) for r in found if r["problem"] is None} == {"2014-01-02 03:04:05.678901"}
    assert sorted(r["problem"] for r in found if r["problem"]) == ["fields", "fields", "number", "number"]
    assert all(r["user_id"] is None and r["logged_at"] is None for r in found if r["problem"])
    aside = {r["raw_record"].strip(): r["problem"] for r in spark.read.parquet(quarantine).collect()}
    assert aside == {records[1]: "number", records[2]: "fields", records[4]: "fields", records[5]: "number"}
