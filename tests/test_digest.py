"""Summaries of many texts, by small clients whose replies are made up for the tests."""

import json
import threading
from dataclasses import dataclass
from functools import partial

from lustra.model.client import ModelCallError, Reply
from lustra.model.digest import digest
from lustra.model.service import Models
from lustra.plans.all_jobs import run_jobs


@dataclass
class Counting:
    """Answers with the number of texts or the sum of such answers, and notes the texts it read."""

    path: str
    provider: str = "counting"
    model: str = "c1"
    supports_vision: bool = False

    def complete(self, request):
        texts = json.loads(request.prompt.split("INPUT:\n", 1)[1])["texts"]
        if any("unanswerable" in t for t in texts):
            raise ModelCallError("down")
        joins = "summaries of parts" in request.prompt
        with open(self.path, "a") as f:
            f.write(json.dumps([joins, texts]) + "\n")
        return Reply(f" {sum(map(int, texts)) if joins else len(texts)} ", 1, 1, self.provider, self.model)


def _clients(path):
    return [Counting(path)]


def test_one_summary_covers_all_texts_of_a_subject(spark, tmp_path):
    notes = tmp_path / "notes"
    long = "".join(f"{i:04d}é😀\n" for i in range(60))
    rows = [("few", "a"), ("few", "a"), ("few", "b" * 98), ("few", " \t"), ("few", None), (None, "lost"), ("blank", ""), ("bad", "unanswerable"), ("bad", "x" * 100), ("long", long)]
    rows += [("many", f"text {i} " + "y" * (i % 90)) for i in range(400)]
    models = Models(partial(_clients, str(notes)), str(tmp_path / "models"))
    reviews = spark.createDataFrame(rows, "part string, chars string")
    got = {r.part: r for r in digest(reviews, "part", "chars", models, max_chars=100).collect()}
    assert set(got) == {"few", "bad", "long", "many"}
    assert tuple(got["few"])[1:] == (2, 99, 1, 99, "2", None)
    assert got["bad"].summary == "" and "down" in got["bad"]._error
    assert (got["long"].characters, got["long"].requests, got["long"].summary) == (len(long), 5, "5")
    assert got["many"].texts == 400 and got["many"].summary == "400" and got["many"].largest_request <= 100
    calls = [json.loads(line) for line in notes.read_text().splitlines()]
    read = [t for joins, texts in calls if not joins for t in texts]
    assert sorted(t for t in read if t.startswith("text")) == sorted(t for s, t in rows if s == "many")
    assert max(sum(map(len, texts)) for joins, texts in calls if not joins) <= 100
    assert sorted("".join(t for t in read if "é" in t)) == sorted(long)
    # The second run is answered from the cache.
    again = digest(reviews, "part", "chars", models, max_chars=100)
    assert {r.part: r for r in again.collect()} == got and len(notes.read_text().splitlines()) == len(calls)
    assert digest(reviews.limit(0), "part", "chars", models).count() == 0


def test_a_failing_job_does_not_stop_the_others(spark):
    def load(n):
        spark.range(n).write.mode("overwrite").saveAsTable("job_rows")

    def fail():
        raise ValueError("no input")

    for _ in range(2):
        rows = run_jobs(spark, {"first": (lambda: load(3), "job_rows"), "broken": (fail, "job_rows"), "last": (lambda: load(5), "job_rows")}).collect()
        assert [(r.job, r.status, r.rows_out) for r in rows] == [("first", "OK", 3), ("broken", "FAILED: no input", None), ("last", "OK", 5)]


def test_jobs_with_tables_of_their_own_run_side_by_side(spark):
    both = threading.Barrier(2)

    def load(table):
        both.wait(timeout=30)
        spark.range(2).write.mode("overwrite").saveAsTable(table)

    rows = run_jobs(spark, {t: (lambda t=t: load(t), t) for t in ("side_a", "side_b")}).collect()
    assert [(r.job, r.status, r.rows_out) for r in rows] == [("side_a", "OK", 2), ("side_b", "OK", 2)]
