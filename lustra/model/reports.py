"""Model-backed reports over tables: anomaly explanations, semantic profiles,
quality narratives, schema matching, semantic validation and transform advice.

Per-dataset requests are built from digests bounded by the column count
(profiles, scores) plus a few example rows; explanations and semantic
validation send every finding or row, in batches. All go through the same
executor-side call path as row-level requests.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lustra.functions.matching import best_matching
from lustra.functions.text import quote
from lustra.model import parsing
from lustra.model.client import ModelCallError
from lustra.model.service import Models, pack
from lustra.model.tasks import task_prompt
from lustra.operators.profile import column_profile
from lustra.session import materialize

# Values an explanation may set; anything else keeps the finding's original value.
ANOMALY_TYPES = ["data_error", "potential_fraud", "legitimate_outlier", "system_error", "inconsistency"]
SEVERITIES = ["critical", "warning", "info"]
EXPLAIN_INSTRUCTIONS = (
    "Explain each finding and reclassify it: anomaly_type, severity (critical, warning, info), confidence 0..1, "
    "explanation, recommended_action. Reply with JSON {\"results\": [{\"id\": ...}]}."
)


def ask_once(spark: SparkSession, task: str, instructions: str, payload: dict, models: Models) -> tuple[str | None, str | None]:
    """One request built from a bounded digest; returns (reply, error)."""
    req = spark.createDataFrame([(json.dumps(payload, default=str),)], "payload string")
    req = req.select(F.concat(F.lit(f"TASK: {task}\n{instructions}\nINPUT:\n"), F.col("payload")).alias("prompt"))
    row = models.ask(req, [], task).collect()[0]
    return row["reply"], row["_error"]


def _row_digest(df: DataFrame) -> F.Column:
    """The row as JSON text."""
    return F.to_json(F.struct(*[F.col(quote(c)).cast("string").alias(c) for c in df.columns]))


def _unfenced(reply: str) -> str:
    """The reply without a code fence, whatever language the fence names."""
    return re.sub(r"\A\s*```\w*\s*|\s*```\s*\Z", "", reply)


def explain_findings(rows: DataFrame, findings_of, key: list[str], models: Models, batch_size: int = 10) -> DataFrame:
    """Findings with a model's explanation; invalid reply fields keep the original values.

    ``findings_of(df, key)`` returns the findings of ``df`` identified by ``key``;
    each finding is sent with its whole row. A finding without an answer keeps
    its values and has no recommended action.
    """
    with_row = rows.withColumn("_row", _row_digest(rows))
    sent = F.to_json(F.struct("detector", "column", "value", "anomaly_type", "severity", F.col("_row").alias("row")))
    found = materialize(findings_of(with_row, [*key, "_row"]).withColumn("text", sent).drop("_row"), "findings")
    answers = models.ask_items(found, "explain", lambda items: task_prompt("explain", EXPLAIN_INSTRUCTIONS, items), size=batch_size)
    j = found.join(answers.select("text", F.try_parse_json("answer").alias("r")), "text", "left")
    kind, severity = (F.lower(F.try_variant_get("r", f"$.{f}", "string")) for f in ("anomaly_type", "severity"))
    confidence, action = F.try_variant_get("r", "$.confidence", "double"), F.try_variant_get("r", "$.recommended_action", "string")
    return j.select(
        *[F.col(quote(k)) for k in key], "column",
        F.when(kind.isin(ANOMALY_TYPES), kind).otherwise(F.col("anomaly_type")).alias("anomaly_type"),
        F.when(severity.isin(SEVERITIES), severity).otherwise(F.col("severity")).alias("severity"),
        F.coalesce(F.try_variant_get("r", "$.explanation", "string"), F.lit("")).alias("explanation"),
        F.when(F.isnull("r"), "").when(F.length(F.trim(action)) > 0, action).otherwise("investigate").alias("recommended_action"),
        F.when(confidence.between(0.0, 1.0), confidence).otherwise(F.col("confidence")).alias("confidence"),
    )


def semantic_profile(spark: SparkSession, profile: DataFrame, dataset_name: str, models: Models) -> tuple[DataFrame, dict]:
    """(per column: semantic_type, description, issues, adjusted score; dataset fields with _error)."""
    prof = [r.asDict() for r in profile.collect()]
    digest = [{k: v for k, v in p.items() if k != "sample_values"} | {"samples": p.get("sample_values")} for p in prof]
    reply, err = ask_once(spark, "profile", "Describe each column: semantic_type, description, issues.", {"dataset": dataset_name, "columns": digest}, models)
    by_name, dataset = {}, {"summary": "", "relationships": [], "recommendations": [], "_error": err}
    if reply is not None:
        try:
            obj = json.loads(_unfenced(reply))
            for c in obj.get("columns", []):
                if isinstance(c, dict) and c.get("name"):
                    by_name[c["name"]] = c
            dataset.update(summary=obj.get("summary") or "", relationships=list(obj.get("relationships") or []), recommendations=list(obj.get("recommendations") or []))
        except (ValueError, AttributeError) as exc:
            dataset["_error"] = f"unparsable reply: {exc.__class__.__name__}"
    out = []
    for p in prof:
        c = by_name.get(p["column"], {})
        issues = [str(i) for i in (c.get("issues") or [])]
        out.append((p["column"], c.get("semantic_type") or "", c.get("description") or "", issues, max(0, p["quality_score"] - 10 * len(issues))))
    return spark.createDataFrame(out, "column string, semantic_type string, description string, issues array<string>, quality_score int"), dataset


def quality_narrative(spark: SparkSession, df: DataFrame, scores: dict, dataset_name: str, models: Models, sample_rows: int = 10) -> DataFrame:
    """Summary, critical issues and recommendations from the scores and a few rows; scores unchanged."""
    rows = [json.loads(j) for j in df.select(F.to_json(F.struct(*[F.col(quote(c)) for c in df.columns]))).limit(sample_rows).toPandas().iloc[:, 0]]
    reply, err = ask_once(spark, "narrative", "Summarise the data quality.", {"dataset": dataset_name, "scores": scores, "rows": rows}, models)
    obj = {}
    if reply is not None:
        try:
            obj = json.loads(_unfenced(reply))
        except ValueError:
            err = "unparsable reply"
    return spark.createDataFrame(
        [(dataset_name, scores.get("Overall"), obj.get("summary", ""), list(obj.get("critical_issues") or []), list(obj.get("recommendations") or []), err)],
        "dataset_name string, overall_score int, summary string, critical_issues array<string>, recommendations array<string>, _error string",
    )


def _digest(df: DataFrame, rows: int = 5) -> dict:
    sample = [json.loads(j) for j in df.select(F.to_json(F.struct(*[F.col(quote(c)) for c in df.columns]))).limit(rows).toPandas().iloc[:, 0]]
    return {"columns": [{"name": f.name, "type": f.dataType.simpleString()} for f in df.schema.fields], "rows": sample}


def match_schemas(spark: SparkSession, source: DataFrame, target: DataFrame, models: Models, context: str = "", least: float = 0.0) -> tuple[DataFrame, dict]:
    """(mappings: source_column, target_column, confidence, transform_hint; unmapped lists).

    Of the pairs that the model suggests with a confidence of ``least`` or more,
    those with the greatest total confidence are taken in which no column
    occurs twice, on either side.
    A missing target or an unparsable reply raises rather than returning an empty mapping.
    """
    if target is None or not target.columns:
        raise ValueError("schema matching needs a target table")
    payload = {"source": source.columns, "target": target.columns, "source_digest": _digest(source), "target_digest": _digest(target), "context": context}
    reply, err = ask_once(spark, "mapping", "Map source columns onto target columns with confidence 0..1.", payload, models)
    if reply is None:
        raise ModelCallError(f"schema matching failed: {err}")
    try:
        obj = json.loads(_unfenced(reply))
        maps = obj["mappings"] if isinstance(obj, dict) else obj
    except (ValueError, KeyError, TypeError) as exc:
        raise ModelCallError(f"unparsable schema mapping reply: {exc.__class__.__name__}") from exc
    offered = {}
    for m in maps:
        s, t, conf = m.get("source_column"), m.get("target_column"), m.get("confidence")
        if s in source.columns and t in target.columns and isinstance(conf, (int, float)) and least <= conf <= 1:
            offered[s, t] = max(offered.get((s, t), (0.0, "")), (float(conf), str(m.get("transform_hint") or "")))
    chosen = best_matching({pair: conf for pair, (conf, _) in offered.items()})
    out = [(s, t, *offered[s, t]) for s, t in sorted(chosen, key=lambda p: source.columns.index(p[0]))]
    seen = {o[0] for o in out}
    mapped_t = {o[1] for o in out}
    extra = {
        "unmapped_source": [c for c in source.columns if c not in seen],
        "unmapped_target": [c for c in target.columns if c not in mapped_t],
        "notes": obj.get("notes", "") if isinstance(obj, dict) else "",
    }
    return spark.createDataFrame(out, "source_column string, target_column string, confidence double, transform_hint string"), extra


VALIDATE_INSTRUCTIONS = "List errors and warnings about these rows against the context. Reply with JSON {\"errors\": [...], \"warnings\": [...]}."


def semantic_validation(df: DataFrame, models: Models, context: str = "", batch_size: int = 50) -> DataFrame:
    """What a model finds wrong with the rows: ``level`` (error or warning), ``message``, and the ``requests`` and ``rows`` it came from.

    Every distinct row is sent, up to ``batch_size`` to a request. The table is
    valid if no message is an error. Requests that fail add one warning that
    says so, and no error.
    """
    rows = df.select(_row_digest(df).alias("text")).groupBy("text").count().select(F.sha2("text", 256).alias("id"), "text", "count")
    rows = materialize(rows, "rows-to-validate")
    nulls = df.agg(*[F.count_if(F.col(quote(c)).isNull()).alias(c) for c in df.columns]).collect()[0].asDict()
    header = {"context": context, "checklist": ["types", "ranges", "consistency"], "columns": [{"column": c, "nulls": n} for c, n in nulls.items()]}
    payload = F.struct(F.lit(json.dumps(header)).alias("table"), F.transform("items", lambda it: it["text"]).alias("rows"))
    requests = pack(rows, batch_size).select("batch_id", F.size("items").cast("bigint").alias("n"), task_prompt("validate", VALIDATE_INSTRUCTIONS, payload).alias("prompt"))
    replies = models.ask(requests, ["batch_id", "n"], "validate")
    said = F.try_parse_json(parsing.strip_fence(F.col("reply")))
    levels = [F.struct(F.lit(level).alias("level"), F.try_variant_get(said, f"$.{level}s", "array<string>").alias("messages")) for level in ("error", "warning")]
    found = replies.where("_error is null").select("n", F.explode(F.array(*levels)).alias("l")).select("n", "l.level", F.explode(F.array_distinct("l.messages")).alias("message"))
    failed = replies.agg(F.count_if(F.col("_error").isNotNull()).alias("requests"), F.count("*").alias("all"), F.sum(F.when(F.col("_error").isNotNull(), F.col("n"))).alias("rows"), F.max("_error").alias("why"))
    text = F.format_string("semantic validation unavailable for %d of %d requests: %s", "requests", "all", "why")
    missing = failed.where("requests > 0").select(F.lit("warning").alias("level"), text.alias("message"), "requests", "rows")
    return found.groupBy("level", "message").agg(F.count("*").alias("requests"), F.sum("n").alias("rows")).union(missing)


def transform_advice(spark: SparkSession, df: DataFrame, dataset_name: str, models: Models, target_use_case: str = "") -> DataFrame:
    """Suggested transforms, validations and target schema; nothing is applied.

    The model gets the whole table's column profile (nulls, distinct values,
    ranges, means and sample values) and ten rows.
    """
    payload = _digest(df, 10) | {"dataset": dataset_name, "use_case": target_use_case, "columns": [r.asDict() for r in column_profile(df).collect()]}
    reply, err = ask_once(spark, "advice", "Suggest transforms, validations and a target schema.", payload, models)
    obj = {}
    if reply is not None:
        try:
            obj = json.loads(_unfenced(reply))
        except ValueError:
            err = "unparsable reply"
    transforms = [
        (t.get("step_name", ""), t.get("description", ""), t.get("priority") or "medium", t.get("reason", ""))
        for t in obj.get("suggested_transforms") or [] if isinstance(t, dict)
    ]
    warnings = list(obj.get("warnings") or []) + ([f"advice unavailable: {err}"] if err else [])
    return spark.createDataFrame(
        [(obj.get("dataset_summary", ""), transforms, list(obj.get("suggested_validations") or []), {str(k): str(v) for k, v in (obj.get("suggested_schema") or {}).items()}, warnings)],
        "dataset_summary string, suggested_transforms array<struct<step_name:string,description:string,priority:string,reason:string>>, "
        "suggested_validations array<string>, suggested_schema map<string,string>, warnings array<string>",
    )
