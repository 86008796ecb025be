"""Model jobs with small clients whose replies are made up for the tests."""

import json
from dataclasses import dataclass, replace
from functools import partial

import pytest
from pyspark.sql import functions as F

from lustra.functions.matching import best_matching
from lustra.model import calls, reports, tasks
from lustra.model.client import ModelCallError, Reply, Request
from lustra.model.service import Models, pack
from lustra.plans import model_jobs, model_reports_jobs
from lustra.streaming import jobs


class Broken:
    provider, model, supports_vision = "broken", "x", False

    def complete(self, request):
        raise ModelCallError("down")


@dataclass
class Noting:
    """Notes every prompt in a file, so that calls made by executors can be counted and read."""

    path: str
    provider: str = "noting"
    model: str = "n1"
    supports_vision: bool = True

    def complete(self, request):
        with open(self.path, "a") as f:
            f.write(json.dumps(request.prompt) + "\n")
        return Reply(self.reply(request.prompt), 10, 5, self.provider, self.model, 0.25)

    def reply(self, prompt):
        return "ok:" + prompt[-20:]


class Rating(Noting):
    """Calls texts with 'good' positive and others negative; passes over those with 'skip'."""

    def reply(self, prompt):
        items = json.loads(prompt.split("INPUT:\n", 1)[1])["items"]
        found = [{"id": i["id"], "sentiment": {"label": "positive" if "good" in i["text"] else "negative", "score": 0.5}, "language": "EN"} for i in items if "skip" not in i["text"]]
        return "```json\n" + json.dumps({"results": found[::-1]}) + "\n```"


@dataclass
class Fixed(Noting):
    text: str = ""

    def reply(self, prompt):
        return self.text


def chain(*clients):
    return list(clients)


@pytest.fixture
def notes(tmp_path):
    path = tmp_path / "prompts"
    path.write_text("")
    return path


def models(tmp_path, *clients):
    return Models(partial(chain, *clients), str(tmp_path / "models"))


def prompts(notes):
    return [json.loads(line) for line in notes.read_text().splitlines()]


def test_the_next_client_answers_and_the_last_failure_is_told(spark, tmp_path, notes):
    req = spark.createDataFrame([(1, "hello")], "id long, prompt string")
    row = models(tmp_path, Broken(), Noting(str(notes))).ask(req, ["id"], "text").first()
    assert (row.provider, row._error, row.attempts) == ("noting", None, 2)
    row = models(tmp_path, Broken(), Broken()).ask(req, ["id"], "text").first()
    assert row.reply is None and row.input_tokens == 0 and "down" in row._error


def test_images_need_a_client_that_reads_them(spark, tmp_path):
    files = spark.createDataFrame([(1, bytearray(b"x"), "image/png")], "id long, content binary, media string")
    with pytest.raises(ModelCallError):
        tasks.vision_replies(files, "id", "content", "media", models(tmp_path, Broken()))


def test_requests_are_paid_for_once_and_logged_once_per_run(spark, tmp_path, notes):
    ask = models(tmp_path, Noting(str(notes)))
    req = spark.createDataFrame([(i, f"prompt {i % 3}") for i in range(9)], "id long, prompt string")
    assert ask.ask(req, ["id"], "text").where("not cache_hit").count() == 9 and len(prompts(notes)) == 3
    again = replace(ask, run="second")
    for _ in range(2):  # the second time is a retry of the same run
        assert again.ask(req, ["id"], "text").where("cache_hit and reply like 'ok:%'").count() == 9
    assert len(prompts(notes)) == 3 and ask.cache(spark).count() == 3
    log = [(r.run == "second", r.cache_hit, r.cost_usd, r.input_tokens, r.provider) for r in ask.log(spark).collect()]
    assert sorted(log) == [(False, False, 0.25, 10, "noting")] * 3 + [(True, True, 0.0, 10, "noting")] * 3


def test_requests_are_spread_over_tasks(spark, tmp_path, notes):
    req = spark.createDataFrame([(i, f"prompt {i}") for i in range(60)], "id long, prompt string")
    assert models(tmp_path, Noting(str(notes))).ask(req, ["id"], "text").where("reply like 'ok:%'").count() == 60
    # Each task that has requests writes a file.
    assert len(list((tmp_path / "models" / "calls").rglob("part-*.parquet"))) == spark.sparkContext.defaultParallelism


def test_call_log_of_two_runs(spark, tmp_path, notes):
    spark.createDataFrame([("R1", "fine"), ("R2", "fine"), ("R3", "fine "), ("R4", None), ("R5", " ")], "review_id string, review_text string").write.parquet(str(tmp_path / "reviews.parquet"))
    rows = model_jobs.model_call_log(spark, str(tmp_path), models(tmp_path, Noting(str(notes)))).collect()
    assert len({r.text_hash for r in rows}) == 2 and len(prompts(notes)) == 2
    assert sorted((r.run, r.cache_hit, r.cost_usd, r.output_tokens) for r in rows) == [(1, False, 0.25, 5)] * 2 + [(2, True, 0.0, 5)] * 2


def test_one_new_text_makes_one_call(spark, tmp_path, notes):
    ask = models(tmp_path, Rating(str(notes)))
    rows = [(f"R{i:02d}", f"good text {i}") for i in range(23)]
    first = tasks.enrich(spark.createDataFrame(rows, "review_id string, review_text string"), "review_id", "review_text", ask, ["sentiment"])
    assert first.where("sentiment_label = 'positive'").count() == 23 and len(prompts(notes)) == 3
    more = [("A", "bad text"), *rows]
    second = tasks.enrich(spark.createDataFrame(more, "review_id string, review_text string"), "review_id", "review_text", ask, ["sentiment"])
    assert second.count() == 24 and len(prompts(notes)) == 4 and prompts(notes)[-1].count('"text"') == 1


def test_answers_are_matched_by_id_and_missing_ones_get_defaults(spark, tmp_path, notes):
    rows = [("R1", "good one"), ("R1", "poor, I hate it"), ("R1", None), ("R2", "poor, I hate it"), ("R2", "poor, I hate it"), ("R3", " "), ("R4", "skip this")]
    df = spark.createDataFrame(rows, "review_id string, review_text string")
    found = tasks.enrich(df, "review_id", "review_text", models(tmp_path, Rating(str(notes))), ["sentiment", "language"]).collect()
    expected = {rows[0]: "positive", rows[1]: "negative", rows[2]: "unknown", rows[3]: "negative", rows[5]: "unknown", rows[6]: "unknown"}
    assert {(r.review_id, r.review_text): r.sentiment_label for r in found} == expected and len(found) == 6
    assert {r.detected_language for r in found if r.sentiment_label != "unknown"} == {"en"}
    failed = tasks.enrich(df, "review_id", "review_text", models(tmp_path / "other", Broken()), ["sentiment"]).collect()
    assert {(r.sentiment_label, r._error is not None) for r in failed if (r.review_text or " ").strip()} == {("unknown", True)}


def test_requests_stay_under_their_size(spark):
    sizes = [10, 400, 300, 600, 2, 499, 500, 501, 3000, *[90] * 40]
    items = spark.createDataFrame([(str(i), chr(97 + i % 26) * n) for i, n in enumerate(sizes)], "id string, text string")
    batches = [[(i.id, len(i.text)) for i in r["items"]] for r in pack(items, 10, 1000).collect()]
    assert sorted(int(i) for b in batches for i, _ in b) == list(range(len(sizes)))
    assert all(len(b) == 1 or len(b) <= 10 and sum(n for _, n in b) <= 1000 for b in batches)


def test_explanations_keep_what_the_model_leaves_out(spark, tmp_path, notes):
    class Explaining(Noting):
        def reply(self, prompt):
            items = json.loads(prompt.split("INPUT:\n", 1)[1])
            rows = {i["id"]: json.loads(json.loads(i["text"])["row"]) for i in items}
            said = {"a": {"severity": "info", "confidence": 7, "recommended_action": "call them"}, "b": {"severity": "bad"}}
            return json.dumps({"results": [{"id": i, **said[r["id"]]} for i, r in rows.items() if r["id"] in said]})

    df = spark.createDataFrame([("a", 1, "x"), ("a", 1, "y"), ("b", 1, "z"), ("c", 1, "z")], "id string, n int, note string")

    def findings(rows, key):
        fixed = {"detector": "d", "column": "n", "value": "1", "anomaly_type": "inconsistency", "severity": "warning"}
        return rows.select(*key, *[F.lit(v).alias(k) for k, v in fixed.items()], F.lit(0.5).alias("confidence"))

    found = reports.explain_findings(df, findings, ["id"], models(tmp_path, Explaining(str(notes)))).collect()
    kept = {r.id: (r.anomaly_type, r.severity, r.confidence, r.recommended_action) for r in found}
    assert len(found) == 4 and sum(p.count("note") for p in prompts(notes)) == 4
    assert kept == {"a": ("inconsistency", "info", 0.5, "call them"), "b": ("inconsistency", "warning", 0.5, "investigate"), "c": ("inconsistency", "warning", 0.5, "")}


def test_validation_returns_a_row_per_message(spark, tmp_path, notes):
    df = spark.createDataFrame([(i, "a") for i in range(60)], "id long, note string")
    said = json.dumps({"errors": ["wrong", "wrong"], "warnings": ["odd"]})
    rows = reports.semantic_validation(df, models(tmp_path, Fixed(str(notes), text=said))).collect()
    assert sorted(map(tuple, rows)) == [("error", "wrong", 2, 60), ("warning", "odd", 2, 60)]
    row, *rest = reports.semantic_validation(df, models(tmp_path / "other", Broken())).collect()
    assert (row.level, row.requests, rest) == ("warning", 2, []) and "2 of 2 requests" in row.message


def test_schema_matching_takes_each_column_once(spark, tmp_path, notes):
    src = spark.createDataFrame([("S1", "n", 2.0)], "code string, title string, cost double")
    tgt = spark.createDataFrame([("P1", "s", "n", 2.0)], "id string, sku string, name string, price double")
    pairs = [("code", "sku", 0.9), ("code", "id", 0.8), ("title", "sku", 0.85), ("title", "name", 0.3), ("cost", "price", 0.7), ("cost", "none", 1.0)]
    said = json.dumps({"mappings": [{"source_column": s, "target_column": t, "confidence": c} for s, t, c in pairs]})
    mapping, rest = reports.match_schemas(spark, src, tgt, models(tmp_path, Fixed(str(notes), text=said)), least=0.5)
    assert {(r.source_column, r.target_column) for r in mapping.collect()} == {("code", "id"), ("title", "sku"), ("cost", "price")}
    assert (rest["unmapped_source"], rest["unmapped_target"]) == ([], ["name"])
    for client in (Broken(), Fixed(str(notes), text="I cannot help with that")):
        with pytest.raises(ModelCallError):
            reports.match_schemas(spark, src, tgt, models(tmp_path / type(client).__name__, client))
    assert best_matching({}) == set() and best_matching({("a", "x"): 0.0}) == set()


def test_advice_is_asked_with_the_whole_profile(spark, tmp_path, notes):
    df = spark.createDataFrame([(1, "a"), (3, None), (5, "b")], "n int, note string")
    reports.transform_advice(spark, df, "t", models(tmp_path, Fixed(str(notes), text="{}"))).collect()
    sent = {c["column"]: c for c in json.loads(prompts(notes)[0].split("INPUT:\n", 1)[1])["columns"]}
    assert (sent["n"]["min_value"], sent["n"]["max_value"], sent["n"]["mean_value"], sent["note"]["null_count"]) == (1, 5, 3, 1)


def test_invoice_intake_writes_issues_and_quality(spark, tmp_path, notes):
    record = {"vendor_name": "", "invoice_number": "7", "subtotal": 10.0, "tax": 1.0, "total": 12.0, "line_items": [{"description": "a", "quantity": 1, "unit_price": 10.0, "total": 10.0}]}
    scans = spark.createDataFrame([(1, "a.png", bytearray(b"\x89PNG1")), (2, "b.pdf", bytearray(b"%PDF-"))], "scan_id long, path string, content binary")
    scans.withColumn("modified_at", F.expr("timestamp_ntz'2025-01-01 00:00:00'")).write.parquet(str(tmp_path / "invoice_scans.parquet"))
    ask, out = models(tmp_path, Fixed(str(notes), text=json.dumps(record))), tmp_path / "out"
    rows = model_reports_jobs.invoice_intake(spark, str(tmp_path), ask, str(out)).collect()
    issues = spark.read.parquet(str(out / "issues"))
    assert len(rows) == 2 and {r._validation_issues for r in rows} == {issues.where("scan_id = 1").count()} != {0}
    assert "Overall" in {r.name for r in spark.read.parquet(str(out / "quality")).collect()} and ask.log(spark).count() == 2


def test_enrichment_upsert_calls_only_for_new_or_changed_texts(spark, tmp_path, notes):
    ask, target = models(tmp_path, Rating(str(notes))), str(tmp_path / "target")
    first = spark.createDataFrame([(f"R{i}", f"good text {i}") for i in range(15)], "review_id string, review_text string")
    for _ in range(2):
        assert jobs.enrich_upsert(first, target, ask, operations=["sentiment"]).count() == 15
        assert len(prompts(notes)) == 2
    changed = first.withColumn("review_text", F.when(F.col("review_id") == "R3", "bad broken").otherwise(F.col("review_text")))
    out = {r.review_id: r.sentiment_label for r in jobs.enrich_upsert(changed, target, ask, operations=["sentiment"]).collect()}
    assert len(prompts(notes)) == 3 and len(out) == 15 and out["R3"] == "negative" and out["R4"] == "positive"


def test_replies_leave_a_batch_before_all_its_requests_are_sent(spark):
    """Counts, in each reply, the requests whose prompts the worker still holds."""
    import gc

    class Counting:
        provider, model, supports_vision = "test", "count", False

        def complete(self, request):
            held = sum(isinstance(o, Request) for o in gc.get_objects())
            return Reply(str(held), 1, 1, "test", "count")

    rows = spark.range(600).coalesce(1).selectExpr("id", "concat('prompt ', id) AS prompt")
    out = calls.complete(rows, lambda: [Counting()], ["id"]).collect()
    assert sorted(r.id for r in out) == list(range(600)) and max(int(r.reply) for r in out) < 200
