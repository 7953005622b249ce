import csv
import datetime as dt
import io
import zipfile

import pytest
from pyspark.sql import functions as F

from receiptlens.plans import archive_loads as AL
from receiptlens.plans.sendings import merge_archives, opens_with_receipt_fields
from receiptlens.sinks.catalog import TableStore
from receiptlens.sources import archives as ZA
from receiptlens.streaming.archives import stream_archive_ingest

from conftest import rows, same_rows

# Made-up export members for the test.
RECEIPTS_1 = ("id,date,brand_id,trans_amt,email_address\n"
              "1,2021-03-01 09:00:00,10,$5.00,ann@a.example\n"
              "2,2021-03-01 10:00:00,10,$20.00,Bo Lee <bo@b.example>\n"
              "3,2021-03-01 11:00:00,20,-30.50,cy@a.example\n")
RECEIPTS_2 = ("date,id,brand_id,trans_amt,email_address\r\n"
              "2021-03-02 09:00:00,1,10,$10.00,ann@a.example\r\n"
              '2021-03-02 10:00:00,4,20,"$1,234.50",di@A.example\r\n'
              "2021-03-02 11:00:00,5,30,12,no address\r\n"
              '2021-03-02 12:00:00,6,30,$60.00,"eve@b.example\n(second line)"\r\n')
OPENS_1 = ('id,date,receipt_id,headers\n'
           '101,2021-03-03 08:00:00,1,"{""agent"": ""mail"", ""n"": 1}"\n'
           '102,2021-03-03 09:00:00,1,\n'
           '103,2021-03-03 10:00:00,2,NA\n'
           '104,2021-03-03 11:00:00,3,{}\n')
OPENS_2 = ("id,date,receipt_id\n"
           "104,2021-03-04 11:00:00,1\n105,2021-03-04 12:00:00,5\n106,2021-03-04 13:00:00,99\n"
           "107,2021-03-04 14:00:00,4\n")


def make_zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for name, text in members:
            zf.writestr(name, text)
    return buf.getvalue()


GOLDEN = [("receipt_events_1.csv", RECEIPTS_1), ("receipt_events_2.csv", RECEIPTS_2),
          ("open_events_1.csv", OPENS_1), ("open_events_2.csv", OPENS_2),
          ("OPEN_EVENTS_SUMMARY.CSV", "n\n8\n"), ("manifest.json", "{}"),
          ("receipt_events_readme.txt", "columns\n")]


@pytest.fixture(scope="module")
def archives(spark):
    bad_date = [("receipt_events_1.csv", RECEIPTS_1.replace("2021-03-01 10:00:00", "2021-02-30 10:00:00")),
                ("open_events_1.csv", OPENS_1)]
    no_opens = [("receipt_events_1.csv", RECEIPTS_1)]
    with_bak = GOLDEN + [("old/open_events_0.csv.bak", OPENS_2)]
    data = [("a/golden.zip", dt.datetime(2024, 1, 1), make_zip(GOLDEN)),
            ("a/bad_date.zip", dt.datetime(2024, 1, 2), make_zip(bad_date)),
            ("a/no_opens.zip", dt.datetime(2024, 1, 3), make_zip(no_opens)),
            ("a/with_bak.zip", dt.datetime(2023, 12, 1), make_zip(with_bak))]
    return spark.createDataFrame(data, "path string, arrived timestamp, content binary")


def test_member_families():
    assert ZA.member_family("x/old_open_events.csv.bak") == "open"
    assert ZA.member_family("OPEN_EVENTS.CSV") is None
    assert ZA.member_family("receipt_events_readme.txt") is None


def brute_force_rows(content, columns):
    out = []
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        for i, info in enumerate(zf.infolist()):
            fams = ZA.member_families(info.filename)
            for fam in fams:
                text = zf.read(info).decode("utf-8")
                recs = list(csv.DictReader(io.StringIO(text, newline="")))
                for n, rec in enumerate(recs):
                    vals = [rec.get(c) for c in columns]
                    vals = [None if v in ("", "NA") else v for v in vals]
                    out.append((info.filename, fam, n, *vals))
    return out


def test_scan_matches_brute_force(spark, archives):
    cols = ZA.discover_columns(ZA.list_headers(archives))
    assert cols == ["id", "date", "brand_id", "trans_amt", "email_address", "receipt_id", "headers"]
    got = ZA.scan_rows(archives.where("path = 'a/golden.zip'"), cols).select("member", "family", "src_row", *cols)
    want = brute_force_rows(archives.where("path = 'a/golden.zip'").collect()[0]["content"], cols)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)
    multi = got.where("src_row = 3 and member = 'receipt_events_2.csv'").collect()[0]
    assert multi["email_address"] == "eve@b.example\n(second line)"


def test_family_presence_reports_missing_family(spark, archives):
    p = {r["path"]: (r["receipt_members"], r["open_members"]) for r in ZA.family_presence(archives).collect()}
    assert p["a/no_opens.zip"] == (1, 0) and p["a/golden.zip"] == (2, 2) and p["a/with_bak.zip"] == (2, 3)


def test_load_archives_outcomes_and_final_tables(spark, archives):
    out = {r["path"]: tuple(r)[1:] for r in AL.load_archives(spark, archives, "arch_t1").collect()}
    assert out["a/golden.zip"] == ("loaded", 6, 1, 7, 1)
    assert out["a/bad_date.zip"][0] == "failed" and out["a/bad_date.zip"][1:] == (None,) * 4
    assert out["a/no_opens.zip"][0] == "failed"
    assert out["a/with_bak.zip"] == ("loaded", 6, 1, 7, 5)
    store = TableStore(spark, "arch_t1")
    # The golden archive arrived last among loaded runs, so the tables are its run's.
    assert store.read("receipt_events").count() == 6 and store.read("open_events").count() == 7


def test_loads_keep_unknown_columns_and_fail_damaged_archives(spark):
    # Made-up exports: one with text ids, one with a column of its own, one cut short and one with a flipped byte.
    own = [("receipt_events_1.csv", "id,date,brand_id,trans_amt,email_address,sales channel\n1,2021-03-01 09:00:00,10,$5.00,a@a.example,web\n"),
           ("open_events_1.csv", OPENS_1)]
    text_ids = [("receipt_events_1.csv", RECEIPTS_1.replace("\n1,", "\na1,")), ("open_events_1.csv", OPENS_1)]
    whole = make_zip(GOLDEN)
    flipped = bytearray(whole)
    flipped[80] ^= 0xFF
    contents = {"text_ids": make_zip(text_ids), "own": make_zip(own), "short": whole[:200], "flipped": bytes(flipped)}
    data = [(name, dt.datetime(2024, 1, 1 + i), content) for i, (name, content) in enumerate(contents.items())]
    archives = spark.createDataFrame(data, "path string, arrived timestamp, content binary")
    out = {r["path"]: r["status"] for r in AL.load_archives(spark, archives, "arch_own").collect()}
    assert out == {"own": "loaded", "text_ids": "loaded", "short": "failed", "flipped": "failed"}
    store = TableStore(spark, "arch_own")
    assert [r["sales channel"] for r in store.read("receipt_events").collect()] == ["web"]
    assert "sales channel" not in store.read("open_events").columns


def test_text_keys_and_columns_of_any_name_survive_a_load(spark):
    # Made-up exports: keys that differ in case only, and columns named like those that loads add themselves.
    names = ["path", "rank", "_note", "row_num", "src_file", "Path", "family", "we`ird"]
    receipts = (f"id,date,brand_id,trans_amt,email_address,{','.join(names)}\n"
                "a1,2021-03-01 09:00:00,10,$5.00,a@a.example,p,r,n,1,s,P,f,w\nA1,2021-03-01 09:00:00,10,$6.00,a@a.example,NA,r,n,1,s,P,f,w\n"
                "a1,2021-03-02 09:00:00,10,$7.00,a@a.example,q,r,n,1,s,P,f,w\n007,2021-03-02 09:00:00,,,,,,,,,,,\n")
    opens = "id,date,receipt_id,rank\no1,2021-03-03 08:00:00,a1,x\no2,2021-03-03 08:00:00,a1,x\no3,2021-03-03 08:00:00,7,x\n"
    data = [("old", dt.datetime(2024, 1, 1), make_zip(GOLDEN)), ("text", dt.datetime(2024, 1, 2), make_zip([("receipt_events.csv", receipts), ("open_events.csv", opens)]))]
    archives = spark.createDataFrame(data, "path string, arrived timestamp, content binary")
    found = {(r.archive, r.id): r for r in AL.load_and_count_archive_opens(spark, archives, "arch_text").collect()}
    assert {key[1]: r.opens for key, r in found.items() if key[0] == "text"} == {"a1": 2, "A1": 0, "007": 0}
    assert {key[1]: r.opens for key, r in found.items() if key[0] == "old"} == {"1": 3, "2": 1, "3": 0, "4": 1, "5": 1, "6": 0}
    store = TableStore(spark, "arch_text")
    stored = {r["id"]: r.asDict() for r in store.read("receipt_events").collect()}
    own = ("Path", "path_", "rank", "_note", "row_num_", "src_file_", "family", "we`ird")
    assert [stored["a1"][c] for c in own] == ["P", "q", "r", "n", "1", "s", "f", "w"]
    assert stored["a1"]["src_file"] == "receipt_events.csv" and stored["A1"]["trans_amt"] == 6.0
    # The first run had superseded opens, so their history table exists, though the last run has none.
    assert store.read("receipt_events_historical").count() == 1 and store.read("open_events_historical").count() == 0
    assert store.read("open_events").where("rank = 'x'").count() == 3
    types = {r.column_name: r.inferred_type for r in AL.inferred_types(archives.where("path = 'text'")).where("family = 'receipt'").collect()}
    assert (types["path"], types["row_num"], types["brand_id"]) == ("string", "bigint", "bigint")


def test_per_archive_questions(spark, archives):
    rep = {r["path"]: r for r in AL.archive_engagement_report(archives).collect()}
    g = rep["a/golden.zip"]
    assert (g["avg_opens_all"], g["avg_opens_opened"]) == (pytest.approx(1.0), pytest.approx(1.4))
    assert g["opened_median"] == 20.0 and g["unopened_avg"] == pytest.approx(45.25)
    assert set(rep) == {"a/golden.zip", "a/with_bak.zip"}
    brands = {(r["path"], r["brand_id"]): r["interactions"] for r in AL.archive_brand_interactions(archives).collect()}
    assert brands[("a/golden.zip", 10)] == 4 and brands[("a/golden.zip", 30)] == 1


def test_inferred_types(spark, archives):
    t = {(r["path"], r["family"], r["column_name"]): r["inferred_type"]
         for r in AL.inferred_types(archives).collect()}
    assert t[("a/golden.zip", "receipt", "id")] == "bigint"
    assert t[("a/golden.zip", "receipt", "trans_amt")] == "string"
    assert t[("a/golden.zip", "receipt", "date")] == "string"
    assert t[("a/golden.zip", "open", "headers")] == "string"
    assert ("a/golden.zip", "open", "channel") not in t


def test_resume_skips_completed_runs(spark, archives, tmp_path):
    state = str(tmp_path / "state")
    first = sorted(map(tuple, AL.resume_archive_loads(spark, archives.where("path != 'a/golden.zip'"),
                                                      "arch_t2", state, chunk_size=1).collect()))
    assert len(first) == 3
    again = sorted(map(tuple, AL.resume_archive_loads(spark, archives, "arch_t2", state, chunk_size=2).collect()))
    plain = sorted(map(tuple, AL.load_archives(spark, archives, "arch_t3").collect()))
    assert again == plain
    assert TableStore(spark, "arch_t2").read("open_events").count() == 7


def test_many_archives_need_few_chunks():
    paths = [str(n) for n in range(1000)]
    chunks = list(AL.growing_chunks(paths, done=0))
    assert sum(chunks, []) == paths and [len(c) for c in chunks[:4]] == [1, 1, 2, 4]
    assert len(chunks) == 11
    assert [len(c) for c in AL.growing_chunks(paths, done=600)] == [600, 400]


def test_waiting_archives_are_loaded_together(spark, archives, tmp_path):
    for r in archives.collect():
        target = tmp_path / "landing" / r["path"]
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(r["content"])
    state = tmp_path / "state"
    got = stream_archive_ingest(spark, str(tmp_path / "landing"), "arch_streamed", str(state), str(tmp_path / "checkpoint"))
    assert same_rows(rows(got), rows(AL.load_archives(spark, archives, "arch_at_once")))
    assert len(list((state / "run_log").glob("chunk=*"))) == 1


def test_scan_from_files_equals_scan_from_table(spark, archives, tmp_path):
    root = tmp_path / "landing"
    for r in archives.collect():
        target = root / r["path"]
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(r["content"])
    from_files = ZA.scan_archive_folder(spark, str(root), "*.zip")
    cols = ZA.discover_columns(ZA.list_headers(archives))
    from_table = ZA.scan_rows(archives, cols)
    a = from_files.select("path", "member", "family", "src_row", *cols)
    b = from_table.select("path", "member", "family", "src_row", *cols)
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


def test_merged_receipts_take_newest_across_archives(spark, archives):
    store = TableStore(spark, "merged_receipts")
    merge_archives(store, archives, opens=None)
    current = {r["id"]: r for r in store.read("receipt_events").collect()}
    # Loaded archives golden and with_bak hold the same receipts; with equal dates the
    # earlier arrival (with_bak) wins, and receipt 1's newer version comes from its second member.
    assert set(current) == {1, 2, 3, 4, 5, 6}
    assert current[1]["path"] == "a/with_bak.zip" and current[1]["member"] == "receipt_events_2.csv"
    assert current[1]["trans_amt"] == 10.0
    # Each loaded archive holds 7 receipt rows (6 ids, id 1 twice): 14 rows, 6 current.
    assert store.read("receipt_events_historical").count() == 2 * 7 - 6


def test_archives_merge_in_any_order_and_only_once(spark, archives):
    extra = [("receipt_events_1.csv", "id,date,channel\n1,2022-01-01 00:00:00,shop\n"), ("open_events_1.csv", "id,date,receipt_id\n900,2022-01-02 00:00:00,1\n")]
    late = spark.createDataFrame([("b/late.zip", dt.datetime(2024, 2, 1), make_zip(extra))], archives.schema)
    every = archives.unionByName(late)
    at_once = TableStore(spark, "merged_at_once")
    merge_archives(at_once, every)
    one_by_one = TableStore(spark, "merged_one_by_one")
    for path in ("b/late.zip", "a/golden.zip", "a/bad_date.zip", "a/with_bak.zip", "a/golden.zip"):
        merge_archives(one_by_one, every.where(F.col("path") == path))
    for table in ("receipt_events", "receipt_events_historical", "open_events", "open_events_historical"):
        columns = sorted(at_once.read(table).columns)
        assert same_rows(rows(at_once.read(table).select(columns)), rows(one_by_one.read(table).select(columns)))
    found = {r.open_id: r for r in opens_with_receipt_fields(one_by_one).collect()}
    assert (found[900].channel, found[900].matched) == ("shop", True)
    assert len(found) == one_by_one.read("open_events").count()


def test_archives_are_parsed_where_they_are_read(spark, archives, tmp_path):
    # At least as many scan partitions as the session has cores, as large tables have.
    archives.crossJoin(spark.range(8)).drop("id").repartition(8).write.parquet(str(tmp_path / "archives"))
    stored = spark.read.parquet(str(tmp_path / "archives"))
    assert stored.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    for scan in (ZA.list_headers(stored), ZA.scan_rows(stored, ["id"])):
        assert "Exchange" not in scan._jdf.queryExecution().executedPlan().toString()


def test_only_damage_ends_a_scan_early(spark):
    # Made-up members: one whole archive whose text is not UTF-8, one archive cut short.
    latin = io.BytesIO()
    with zipfile.ZipFile(latin, "w") as zf:
        zf.writestr("receipt_events.csv", "id\n1\n\xe9\n".encode("latin-1"))
    table = lambda content: spark.createDataFrame([("a", dt.datetime(2024, 1, 1), content)], "path string, arrived timestamp, content binary")
    assert ZA.scan_rows(table(make_zip(GOLDEN)[:300]), ["id"], skip_damaged=True).count() == 0
    with pytest.raises(Exception, match="UnicodeDecodeError"):
        ZA.scan_rows(table(latin.getvalue()), ["id"], skip_damaged=True).count()
