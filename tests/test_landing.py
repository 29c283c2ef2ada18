"""Scanning, validating and flattening landed responses (all inputs made up here)."""

from datetime import datetime

from feeds import envelope, feed, match, row, scorer, standing
from touchline.functions.scalars import utc_instant
from touchline.operators import flatten as fl
from touchline.sources import landing


def _matches_body(*elements, **env):
    return {**envelope(**env), "matches": list(elements)}


def test_transport_rejections_in_order(spark):
    rows = [
        row(1, "matches", '{"message": "limit"}', "2024-08-01T10:00:00", status=429),
        row(2, "matches", '{"matches": [', "2024-08-01T10:00:00"),
        row(3, "matches", "[1, 2]", "2024-08-01T10:00:00"),
        row(4, "matches", envelope(), "2024-08-01T10:00:00"),
        row(5, "standings", {**envelope(), "standings": []}, "2024-08-01T10:00:00"),
        row(6, "scorers", {**envelope(), "scorers": []}, "2024-08-01T10:00:00"),
        row(6, "scorers", {**envelope(), "scorers": []}, "2024-08-01T10:00:00"),
    ]
    got = {r.response_id: r.reason for r in landing.rejected_payloads(feed(spark, rows)).collect()}
    assert got == {1: "http_status", 2: "not_json", 3: "not_json", 4: "missing_array", 5: "empty_standings"}


def test_flatten_matches_keeps_text_and_reads_utc(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        body = _matches_body(
            match(10, " Åsa FC", "Team B", 2, 1, "2024-08-17T16:30:00Z"),
            match(11, "Team B", "Åsa FC", None, None, "2024-08-24T14:00:00Z", status="SCHEDULED"),
            season=2024,
        )
        rows = fl.flatten_matches(feed(spark, [row(1, "matches", body, "2024-08-20T00:00:00")]))
        got = sorted(rows.collect(), key=lambda r: r.position)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r.match_id for r in got] == [10, 11]
    assert got[0].home_team == " Åsa FC" and got[0].season == "2024"
    assert got[0].match_date == datetime(2024, 8, 17, 16, 30)
    assert got[1].home_score is None and got[1].away_score is None


def test_absent_key_is_told_apart_from_null(spark):
    body = _matches_body(
        match(10, "A", "B", None, 1, "2024-08-17T14:00:00Z"),
        match(11, "A", "B", 1, 1, "2024-08-18T14:00:00Z", drop=("score.fullTime.home",)),
        match(None, "A", "B", 1, 1, "2024-08-19T14:00:00Z"),
    )
    problems = fl.missing_required_fields(feed(spark, [row(1, "matches", body, "2024-08-20T00:00:00")]))
    got = sorted((r.position, r.field, r.problem) for r in problems.collect())
    assert got == [(1, "score.fullTime.home", "absent"), (2, "id", "null_key")]
    verdict = fl.load_verdicts(feed(spark, [row(1, "matches", body, "2024-08-20T00:00:00")]), "matches")
    assert verdict.first().load_reason == "missing_field"


def test_null_and_mistyped_scores_load_as_null(spark):
    body = _matches_body(
        match(10, "A", "B", None, None, "2024-08-17T14:00:00Z", status="SCHEDULED"),
        match(11, None, "B", "n/a", 3, "2024-08-18T14:00:00Z"),
    )
    verdict = fl.load_verdicts(feed(spark, [row(1, "matches", body, "2024-08-20T00:00:00")]), "matches").first()
    assert verdict.load_reason is None
    assert [(x.home_team, x.home_score, x.away_score) for x in verdict["items"]] == [("A", None, None), (None, None, 3)]


def test_only_first_standings_table_and_duplicates(spark):
    total = [standing("A", 1, 3, 3, 0, 0, 8, 2, 9), standing("B", 2, 3, 1, 2, 0, 5, 3, 5)]
    home = [standing("A", 1, 2, 2, 0, 0, 5, 1, 6)]
    body = {**envelope(season=2024), "standings": [{"type": "TOTAL", "table": total}, {"type": "HOME", "table": home}]}
    dup = {**envelope(), "standings": [{"type": "TOTAL", "table": [total[0], total[0]]}]}
    f = feed(spark, [row(1, "standings", body, "2024-08-20T00:00:00"), row(2, "standings", dup, "2024-08-20T00:00:00")])
    flat = fl.flatten_standings(f).where("response_id = 1").collect()
    assert sorted((r.team, r.played, r.drawn, r.season) for r in flat) == [("A", 3, 0, "2024"), ("B", 3, 2, "2024")]
    dups = [(r.response_id, r.key_value, r.occurrences) for r in fl.duplicate_payload_keys(f).collect()]
    assert dups == [(2, "A", 2)]
    reasons = {r.response_id: r.load_reason for r in fl.load_verdicts(f, "standings").collect()}
    assert reasons == {1: None, 2: "duplicate_key"}


def test_absent_optional_scorer_counters_are_null(spark):
    body = {**envelope(), "scorers": [scorer("P1", "A", 6, 3, 1), scorer("P2", "B", 2, keep_optional=False)]}
    flat = fl.flatten_scorers(feed(spark, [row(1, "scorers", body, "2024-08-20T00:00:00")])).collect()
    got = sorted((r.player_name, r.goals, r.assists, r.penalties) for r in flat)
    assert got == [("P1", 6, 3, 1), ("P2", 2, None, None)]


def test_payload_counts_empty_snapshots_and_copies(spark):
    body = {**envelope(), "standings": [{"type": "TOTAL", "table": []}]}
    rows = [
        row(1, "standings", body, "2024-08-20T00:00:00"),
        row(1, "standings", body, "2024-08-20T00:00:00"),
        row(2, "scorers", {**envelope(), "scorers": [scorer("P", "A", 1)]}, "2024-08-20T00:00:00"),
    ]
    f = feed(spark, rows)
    counts = {r.response_id: r.records for r in landing.payload_counts(f).collect()}
    assert counts == {1: 0, 2: 1}
    assert [r.response_id for r in landing.empty_snapshots(f).collect()] == [1]
    assert [(r.response_id, r.copies) for r in landing.duplicate_landings(f).collect()] == [(1, 2)]


def test_late_landings_count_newer_files_landed_first(spark):
    rows = [
        row(1, "matches", "{}", "2024-08-01T10:00:00", landed="2024-08-05T10:00:00"),
        row(2, "matches", "{}", "2024-08-02T10:00:00", landed="2024-08-02T10:05:00"),
        row(3, "matches", "{}", "2024-08-03T10:00:00", landed="2024-08-03T10:05:00"),
        row(4, "matches", "{}", "2024-08-04T10:00:00", landed="2024-08-06T10:05:00"),
        row(5, "matches", "{}", "2024-08-03T11:00:00", landed="2024-08-03T11:05:00", page=2),
    ]
    got = [(r.response_id, r.newer_landed) for r in landing.late_landings(feed(spark, rows)).collect()]
    assert got == [(1, 2)]


def test_text_after_the_object_rejects_and_repeated_keys_do_not(spark):
    good = '{"matches": [], "matches": [{"id": 1}]}'
    rows = feed(spark, [row(1, "matches", good, "2024-09-01T00:00:00"), row(2, "matches", good + " and more", "2024-09-01T00:00:00")])
    assert {r.response_id: r.reason for r in landing.parsed(rows).collect()} == {1: None, 2: "not_json"}


def test_late_landing_is_found_when_the_newer_file_landed_before_its_fetch_time(spark):
    rows = feed(spark, [
        row(1, "matches", "{}", "2024-09-01T00:00:00", "2024-09-02T00:00:00"),
        row(2, "matches", "{}", "2024-09-05T00:00:00", "2024-09-01T12:00:00"),
    ])
    assert [(r.response_id, r.newer_landed) for r in landing.late_landings(rows).collect()] == [(1, 1)]


def test_date_without_a_time_has_no_offset(spark):
    texts = spark.createDataFrame([("2024-08-17",), ("2024-08-17T16:30:00+02:00",)], "t string")
    got = [str(r[0]) for r in texts.select(utc_instant(texts.t)).collect()]
    assert got == ["2024-08-17 00:00:00", "2024-08-17 14:30:00"]


def test_a_load_reads_each_body_into_typed_rows_only(spark):
    """Taking the reply and its elements out as VARIANTs copies every body."""
    rows = feed(spark, [row(1, "matches", _matches_body(match(1, "A", "B", 1, 1, None)), "2024-09-01T00:00:00")])
    types = fl.typed_replies(rows, "matches", "struct<id: bigint>").select("records", "reason").collect()
    assert [([r.id for r in t.records], t.reason) for t in types] == [([1], None)]
