"""Loading log files: each once, whatever comes later."""

import json
import os

from threatlens.plans.log_files import load_log_files, read_loaded
from threatlens.sources.logs import read_raw_logs


def event(i: int, **more) -> str:
    # A gateway line made up for the test.
    return json.dumps({"timestamp": f"2026-03-01T10:00:{i:02d}+00:00", "remote_addr": "198.51.100.7", "uri": f"/{i}", "status_code": 200, **more})


def write(folder, name: str, lines: list[str]) -> None:
    (folder / name).write_text("".join(line + "\n" for line in lines))


def test_files_are_loaded_once(spark, tmp_path):
    logs, root = tmp_path / "logs", str(tmp_path / "tables")
    logs.mkdir()
    write(logs, "b[1].log", [event(1), event(1), "", "{broken", event(3, status_code="x"), event(4, status_code=403), event(5, waf_score=7)])
    write(logs, "empty.log", [])
    write(logs, "notes.txt", [event(9)])
    first = {r.file_name: r for r in load_log_files(spark, str(logs), root).collect()}
    b = first["b[1].log"]
    assert set(first) == {"b[1].log"}
    assert (b.lines, b.accepted, b.malformed, b.invalid, b.attacks) == (7, 4, 2, 1, 2)
    assert (b.first_event.second, b.last_event.second) == (1, 5)
    requests = {tuple(r) for r in read_loaded(spark, root, "request_logs").select("line_id", "uri").collect()}
    assert len(requests) == 4 and len({i for i, _ in requests}) == 4

    # Nothing new: nothing changes. A file older than all others still counts.
    assert load_log_files(spark, str(logs), root).count() == 1
    write(logs, "a.log", [event(7), "[]"])
    os.utime(logs / "a.log", (0, 0))
    assert load_log_files(spark, str(logs), root).count() == 2
    now = {tuple(r) for r in read_loaded(spark, root, "request_logs").select("line_id", "uri").collect()}
    assert requests < now and len(now) == 5
    dead = read_loaded(spark, root, "dead_letters").select("file_name", "reject_reason", "raw_payload").collect()
    assert sorted(map(tuple, dead)) == [("a.log", "malformed_json", "[]"), ("b[1].log", "invalid_field", event(3, status_code="x")),
                                        ("b[1].log", "malformed_json", ""), ("b[1].log", "malformed_json", "{broken")]
    assert read_loaded(spark, root, "waf_events").count() == 2


def test_an_unfinished_load_leaves_nothing_to_see(spark, tmp_path, monkeypatch):
    from threatlens.plans import log_files
    logs, root = tmp_path / "logs", str(tmp_path / "tables")
    logs.mkdir()
    write(logs, "a.log", [event(1)])

    def dies(*_):
        raise OSError("lost")

    with monkeypatch.context() as patched:
        patched.setattr(log_files, "publish", dies)
        try:
            load_log_files(spark, str(logs), root)
        except OSError:
            pass
    assert read_loaded(spark, root, "request_logs").count() == 0
    load_log_files(spark, str(logs), root)
    assert read_loaded(spark, root, "request_logs").count() == 1


def test_line_ids_stay_when_files_are_added_and_however_files_are_cut(spark, tmp_path):
    write(tmp_path, "b.log", [f"line {i}" for i in range(500)] + ["line 7"])
    before = {tuple(r) for r in read_raw_logs(spark, str(tmp_path)).select("line_id", "value").collect()}
    write(tmp_path, "a.log", ["other"] * 90)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        after = {tuple(r) for r in read_raw_logs(spark, str(tmp_path)).select("line_id", "value").collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(before) == 501 and len(after) == 591 and before < after
