"""CSV landing: text fidelity, NULL markers, header drift, encoding fallback,
malformed records and lineage.  The files are small ones the test writes."""

import datetime as dt

from pyspark.sql import functions as F

from touchline.plans.audit import audit_records
from touchline.sources import landing
from touchline.sources.raw import RAW_COLUMNS
from touchline.sources.store import Warehouse


def _write(path, text, encoding="utf-8"):
    with open(path, "w", encoding=encoding, newline="") as f:
        f.write(text)


def test_text_survives_and_only_empty_or_backslash_n_is_null(spark, scratch_dir):
    path = f"{scratch_dir}/competitions.csv"
    # Made-up rows: a quoted line break, doubled quotes, NA and \N markers.
    _write(path, ' Competition_ID ,NAME,Extra\n" X1 ","line one\nline two",e\n"X2","say ""hi""",\nNA,\\N,""\n')
    raw = landing.ingest_csv(spark, path)
    aligned = landing.align_columns(raw, RAW_COLUMNS["competitions"], keep=["__file"])
    assert aligned.extra == ["extra"]
    assert "url" in aligned.missing and "competition_id" not in aligned.missing
    rows = landing.null_markers(aligned.frame, RAW_COLUMNS["competitions"]).select("competition_id", "name").collect()
    assert [tuple(r) for r in rows] == [(" X1 ", "line one\nline two"), ("X2", 'say "hi"'), ("NA", None)]


def test_latin1_file_is_read_whole_as_latin1(spark, scratch_dir):
    folder = f"{scratch_dir}/clubs.csv"
    import os

    os.makedirs(folder)
    _write(f"{folder}/part-0.csv", "club_id,name\n1,Ørsted\n", "utf-8")
    _write(f"{folder}/part-1.csv", "club_id,name\n2,Málaga\n3,Plain\n", "latin-1")
    enc = {r["__file"].split("/")[-1]: r["encoding"] for r in landing.detect_encodings(spark, folder).collect()}
    assert enc == {"part-0.csv": "utf-8", "part-1.csv": "latin-1"}
    names = sorted(r["name"] for r in landing.ingest_csv(spark, folder).collect())
    assert names == ["Málaga", "Plain", "Ørsted"]


def test_malformed_records_are_counted_and_kept(spark, scratch_dir):
    path = f"{scratch_dir}/game_events.csv"
    _write(path, 'a,b,c,d\n1,2,3,4\n"x\ny",2,3,4\n\n1,2\n1,2,3,4,5\n')
    r = landing.count_malformed_records(spark, path).first()
    assert (r["records"], r["loaded"], r["malformed"]) == (4, 4, 2)


def test_land_raw_files_adds_lineage_and_reports_missing(spark, scratch_dir):
    src = f"{scratch_dir}/src"
    import os

    os.makedirs(src)
    _write(f"{src}/games.csv", "game_id,season\n10,2020\n11,2021\n12,2022\n")
    wh = Warehouse(spark, f"{scratch_dir}/wh")
    clock = lambda: dt.datetime(2024, 5, 1, 10, 0, 0)
    report = {r["table_name"]: r for r in landing.land_raw_files(wh, src, "run-1", clock, tables=["games", "players"]).collect()}
    assert report["games"]["status"] == "OK" and report["games"]["rows"] == 3
    assert report["players"]["status"] == "MISSING"
    landed = wh.read("bronze", "games").orderBy("_row_id").collect()
    assert [r["game_id"] for r in landed] == ["10", "11", "12"]
    assert [r["_row_id"] for r in landed] == [1, 2, 3]
    assert {r["_source_file"] for r in landed} == {"games.csv"} and len({r["_load_id"] for r in landed}) == 1
    assert landed[0]["_loaded_at"] == dt.datetime(2024, 5, 1, 10, 0, 0) and landed[0]["home_club_id"] is None


def test_part_files_go_by_their_own_header_and_encoding(spark, scratch_dir):
    import os

    folder = f"{scratch_dir}/clubs.csv"
    os.makedirs(folder)
    _write(f"{folder}/part-0.csv", "club_id,name\n1,Ørsted\n")
    _write(f"{folder}/part-1.csv", "name,club_id\nMálaga,2\nPlain,3,4\n", "latin-1")
    wh = Warehouse(spark, f"{scratch_dir}/wh")
    landing.land_raw_files(wh, scratch_dir, "run-1", tables=["clubs"])
    landed = wh.read("bronze", "clubs").orderBy("_row_id").collect()
    assert [(r["club_id"], r["name"]) for r in landed] == [("1", "Ørsted"), ("2", "Málaga"), ("3", "Plain")]
    assert len({r["_load_id"] for r in landed}) == 1
    assert wh.read_appended("meta", "landed_records").first()["malformed"] == 1


def test_a_delivery_of_several_files_per_table(spark, scratch_dir):
    import os

    src = f"{scratch_dir}/delivery"
    os.makedirs(f"{src}/clubs-1.csv")
    _write(f"{src}/clubs-0.csv", 'club_id,name\n1,Ørsted\n"2","two\nlines"\n')
    _write(f"{src}/clubs-1.csv/part-0.csv", "name,club_id\nPlain,3\n", "latin-1")  # one file in two parts
    _write(f"{src}/clubs-1.csv/part-1.csv", "name,club_id\nMálaga,4\n", "latin-1")
    _write(f"{src}/clubs-2.csv", "club_id\n5\nx,y,z\n")
    wh = Warehouse(spark, f"{scratch_dir}/wh")
    wh.write("bronze", "games", spark.range(2))
    report = {r["file_name"]: r for r in landing.land_delivery(wh, src, "run-1").collect()}
    assert {n: (r["encoding"], r["rows"], r["malformed"]) for n, r in report.items()} == {
        "clubs-0.csv": ("utf-8", 2, 0), "clubs-1.csv": ("latin-1", 2, 0), "clubs-2.csv": ("utf-8", 2, 1)
    }
    assert "name" in report["clubs-2.csv"]["missing"] and "name" not in report["clubs-1.csv"]["missing"]
    landed = wh.read("bronze", "clubs").orderBy("_row_id").collect()
    assert [(r["club_id"], r["name"], r["_source_file"][6]) for r in landed] == [
        ("1", "Ørsted", "0"), ("2", "two\nlines", "0"), ("3", "Plain", "1"), ("4", "Málaga", "1"), ("5", None, "2"), ("x", None, "2")
    ]
    assert [r["_row_id"] for r in landed] == [1, 2, 3, 4, 5, 6] and len({r["_load_id"] for r in landed}) == 3
    assert wh.read("bronze", "games").count() == 2
    audit = audit_records(wh).collect()
    assert [(r["table_name"], r["rows_read"], r["rows_transformed"], r["rows_inserted"]) for r in audit] == [("clubs", 6, 5, 6)]
