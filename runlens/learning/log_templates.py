"""Mine message templates from untagged log lines and rank them by correlation with job failures.

Numbers are masked first, which leaves few distinct line patterns (``shape``). A word is then
treated as a parameter if many distinct words occur between the same two neighbors. Finally,
repeated phrases are collapsed, so that lists of any length share a template.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runlens.functions.names import UNKNOWN
from runlens.functions.numbers import sum_or_zero
from runlens.model import FAILED, JOB
from runlens.operators.frames import lookup
from runlens.operators.metric_lines import is_tagged, parse_metric_lines
from runlens.operators.ranking import rank_rows
from runlens.scratch import ScratchDir

NUMBER_PLACEHOLDER = "#"
PARAMETER_PLACEHOLDER = "<*>"
REPEAT_PLACEHOLDER = "<...>"

_NUMBER_PATTERN = r"\b(?=[a-f]*+[0-9])[0-9a-f]{8,}+\b|[0-9]++(?:\.[0-9]++)?"
_WORD_BOUNDARY_PATTERN = r"(?<=\p{L})(?!\p{L})|(?<!\p{L})(?=\p{L})"
_REPEATED_PHRASE_PATTERN = r"([ ,;].+?)\1++(?!\p{L})"
_APP_ID_PATTERN = r'"(?:spark_)?app_id"\s*:\s*"([^"]+)"'


def log_templates(log_lines: DataFrame, least_variety: int = 5) -> DataFrame:
    """Return each template with its line and run counts, ranked by correlation with job failure.

    Log files are grouped into runs by folder. If a folder's files reference several applications,
    its runs are distinguished by application id.

    ``jobs`` and ``failed_jobs`` cover the runs that log the template, and ``lift`` is their
    failure rate divided by the fleet's. ``correlation`` is between a job failing and its run
    logging the template. Counting jobs rather than runs prevents a long run, which logs every
    template and has some failure, from associating all templates with failure.
    """
    scratch = ScratchDir(log_lines.sparkSession)
    lines = lookup(
        log_lines, scratch.keep(_map_files_to_runs(log_lines)), ["file_name"]
    ).select("run", "line")
    shape_counts = scratch.keep(
        lines.filter(~is_tagged() & (F.trim("line") != ""))
        .groupBy(
            "run",
            F.regexp_replace("line", _NUMBER_PATTERN, NUMBER_PLACEHOLDER).alias(
                "shape"
            ),
        )
        .agg(F.count("*").alias("lines"), F.min("line").alias("example"))
        .withColumn("shape_id", F.sha2("shape", 256))
    )
    outcomes = scratch.keep(_count_job_outcomes(lines))
    total_jobs, total_failed = outcomes.agg(
        sum_or_zero("jobs"), sum_or_zero("failed_jobs")
    ).first()

    templates = _extract_templates(
        shape_counts.select("shape_id", "shape").distinct(), least_variety
    )
    template_stats = (
        lookup(shape_counts, templates, ["shape_id"])
        .groupBy("template", "run")
        .agg(F.sum("lines").alias("lines"), F.min("example").alias("example"))
        .transform(lookup, outcomes, ["run"])
        .groupBy("template")
        .agg(
            F.min("example").alias("example"),
            F.sum("lines").alias("lines"),
            F.count("*").alias("runs"),
            sum_or_zero("jobs").alias("jobs"),
            sum_or_zero("failed_jobs").alias("failed_jobs"),
        )
        .withColumns(_build_association_metrics(total_jobs, total_failed))
    )
    return rank_rows(template_stats, "correlation", "template")


def _map_files_to_runs(lines: DataFrame) -> DataFrame:
    """Map each ``file_name`` to its ``run``."""
    app_id = F.when(is_tagged(), F.regexp_extract("line", _APP_ID_PATTERN, 1))
    files = (
        lines.select("file_name", app_id.alias("app_id"))
        .distinct()
        .groupBy("file_name")
        .agg(
            F.min(F.when(~F.col("app_id").isin("", UNKNOWN), F.col("app_id"))).alias(
                "app_id"
            )
        )
        .withColumn("folder", F.regexp_extract("file_name", r"(?s)\A.*/", 0))
    )
    folders = files.groupBy("folder").agg(
        (F.min("app_id") < F.max("app_id")).alias("is_shared")
    )
    app_or_file_key = F.coalesce(F.concat("folder", "app_id"), "file_name")
    run_key = F.when(F.col("is_shared"), app_or_file_key).otherwise(F.col("folder"))
    return lookup(files, folders, ["folder"]).select("file_name", run_key.alias("run"))


def _count_job_outcomes(lines: DataFrame) -> DataFrame:
    jobs = parse_metric_lines(lines, JOB).select("run", *JOB.key, "status").distinct()
    return jobs.groupBy("run").agg(
        F.count("*").alias("jobs"),
        F.count_if(F.col("status") == FAILED).alias("failed_jobs"),
    )


def _extract_templates(shapes: DataFrame, least_variety: int) -> DataFrame:
    """Map each ``shape_id`` to its ``template``."""

    def add_context(token: Column, index: Column) -> Column:
        # Words and separators alternate, so the neighboring words are two tokens away.
        neighbors = [F.get("pieces", index + offset) for offset in (-2, -1, 1, 2)]
        context_hash = F.xxhash64(
            *neighbors[:2], F.lit(PARAMETER_PLACEHOLDER), *neighbors[2:]
        )
        word_context = F.when(token.rlike(r"\A\p{L}"), context_hash)
        return F.struct(
            index.alias("index"), token.alias("piece"), word_context.alias("context")
        )

    tokenized = shapes.select(
        "shape_id", F.split("shape", _WORD_BOUNDARY_PATTERN).alias("pieces")
    )
    tokens = tokenized.select("shape_id", F.inline(F.transform("pieces", add_context)))
    parameter_contexts = (
        tokens.dropna(subset=["context"])
        .groupBy("context")
        .agg(F.count_distinct("piece").alias("variety"))
        .filter(F.col("variety") >= least_variety)
    )
    masked_token = F.when(F.col("variety").isNull(), F.col("piece")).otherwise(
        PARAMETER_PLACEHOLDER
    )
    ordered_tokens = F.sort_array(
        F.collect_list(F.struct("index", masked_token.alias("text")))
    )["text"]
    template = F.regexp_replace(
        F.array_join(ordered_tokens, ""),
        _REPEATED_PHRASE_PATTERN,
        f"$1{REPEAT_PLACEHOLDER}",
    )
    return (
        lookup(tokens, parameter_contexts, ["context"])
        .groupBy("shape_id")
        .agg(template.alias("template"))
    )


def _build_association_metrics(total_jobs: int, total_failed: int) -> dict[str, Column]:
    fleet_failure_rate = total_failed / max(total_jobs, 1)
    jobs = F.col("jobs").cast("double")
    failed_jobs = F.col("failed_jobs")
    denominator = F.sqrt(
        jobs * (total_jobs - jobs) * (fleet_failure_rate * (1 - fleet_failure_rate))
    )
    return {
        "lift": F.try_divide(failed_jobs, jobs * fleet_failure_rate),
        "correlation": F.try_divide(
            failed_jobs - jobs * fleet_failure_rate, denominator
        ),
    }
