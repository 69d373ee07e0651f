"""Insight rows whose texts a language model writes from the findings of the audits.

A model is a function that takes a DataFrame of requests (``report_name, step, account_id,
prompt``) and returns ``report_name, http_status, body`` for those that it answered. It is
asked for the summary of each audited report first, then for a headline of that summary.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.operators.audit import CAMPAIGN_AUDIT, CREATIVE_AUDIT

Model = Callable[[DataFrame], DataFrame]

REPLY_SCHEMA = "struct<parts:array<struct<text:string>>>"

#: What each audited report is about, as the model is told.
SUBJECTS = {
    CAMPAIGN_AUDIT: "bids and budgets of Demand Gen campaigns",
    CREATIVE_AUDIT: "creative coverage of Demand Gen campaigns",
}


def client_model(ask: Callable[[str], tuple[int, str]]) -> Model:
    """A model behind a client of yours: ``ask`` gets a prompt and returns the status and the
    body of the reply. It runs inside the tasks."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            replies = [ask(prompt) for prompt in batch["prompt"]]
            yield pd.DataFrame({"report_name": batch["report_name"],
                                "http_status": [status for status, _ in replies],
                                "body": [body for _, body in replies]})

    return lambda requests: requests.mapInPandas(run, "report_name string, http_status int, body string")


def recorded_model(replies: DataFrame) -> Model:
    """A model that answers from a table of recorded replies, by report, step and the account
    most in need of action."""
    key = ["report_name", "step", "account_id"]
    return lambda requests: (replies.join(F.broadcast(requests.select(*key)), key, "left_semi")
                             .select("report_name", "http_status", "body"))


def audit_findings(rankings: DataFrame, checks: DataFrame, customers: DataFrame) -> DataFrame:
    """Per audited report, the account most in need of action and the ``findings`` as text: a
    line for each ranked account or campaign, with the checks that its campaigns fail.

    The rankings have at most nine rows, so all that is read for them is cut down to their
    accounts before it is grouped."""
    ranked = rankings.select("account_id").distinct()
    names = (customers.join(F.broadcast(ranked), "account_id", "left_semi")
             .groupBy("account_id").agg(F.max(F.trim("account_name")).alias("name")))
    failures = (checks.join(F.broadcast(ranked), "account_id", "left_semi")
                .select("audit", "account_id", F.explode("failed").alias("check_name"))
                .groupBy("audit", "account_id", "check_name").agg(F.count("*").alias("n"))
                .groupBy("audit", "account_id").agg(F.array_sort(F.collect_list(
                    F.format_string("%s (%d)", "check_name", "n"))).alias("failures")))
    line = F.concat(
        F.translate("role", "_", " "), F.lit(" "), F.col("rank").cast("string"), F.lit(": "),
        F.when(F.col("campaign_id").isNotNull(), F.format_string("campaign %d of ", "campaign_id"))
        .otherwise(""),
        F.coalesce("name", F.lit("account")), F.format_string(" (%d), passes %.0f%% of checks",
                                                              "account_id", F.col("score") * 100),
        F.when(F.col("campaign_id").isNull() & F.col("failures").isNotNull(),
               F.concat(F.lit("; campaigns that fail: "), F.array_join("failures", ", "))).otherwise(""))
    lines = (rankings.join(names, "account_id", "left").join(failures, ["audit", "account_id"], "left")
             .select("audit", "role", "rank", "account_id", line.alias("line")))
    first = F.when((F.col("role") == "needs_action") & (F.col("rank") == 1), F.col("account_id"))
    return lines.groupBy(F.col("audit").alias("report_name")).agg(
        F.max(first).alias("account_id"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(
            F.col("role") != "needs_action", "role", "rank", "line"))), lambda x: x["line"]), "\n")
        .alias("findings"))


def _asked(rows: DataFrame, model: Model, step: str, prompt: F.Column, most_chars: int) -> DataFrame:
    """Put the model's text in the column ``step`` where its reply can be used."""
    requests = rows.filter(F.col("account_id").isNotNull()).select(
        "report_name", F.lit(step).alias("step"), "account_id", prompt.alias("prompt"))
    text = F.regexp_replace(F.array_join(F.from_json("body", REPLY_SCHEMA)["parts"]["text"], ""),
                            r"^\s+|\s+$", "")
    texts = (model(requests).filter(F.col("http_status") == 200).select("report_name", text.alias("text"))
             .filter(F.length("text").between(1, most_chars))
             .groupBy("report_name").agg(F.min("text").alias("text")))
    # settled here, so that the model is asked once
    return (rows.join(F.broadcast(texts), "report_name", "left")
            .withColumns({step: F.coalesce("text", step), f"{step}_by_model": F.col("text").isNotNull()})
            .drop("text").checkpoint())


def written_insights(drafts: DataFrame, findings: DataFrame, model: Model,
                     summary_chars: int, headline_chars: int) -> DataFrame:
    """``drafts`` (``table, insights, headline, date``) with the texts of the model.

    A text that is missing, unusable or too long leaves the draft's own in place, as
    ``insights_by_model`` and ``headline_by_model`` tell."""
    rows = drafts.join(findings, drafts["table"] == findings["report_name"], "left").withColumn(
        "report_name", F.col("table")).checkpoint()
    subject = F.create_map(*[F.lit(x) for pair in SUBJECTS.items() for x in pair])[F.col("report_name")]
    rows = _asked(rows, model, "insights", F.concat(
        F.lit("An audit compared the "), subject, F.lit(" with best practices and found:\n"), "findings",
        F.lit(f"\nSum this up for an account manager in one upbeat, factual paragraph of at most "
              f"{summary_chars} characters. Name the accounts that need action and the best adopter.")),
        summary_chars)
    rows = _asked(rows, model, "headline", F.concat(
        F.lit("Write a headline that makes a senior manager read on, of at most "
              f"{headline_chars} characters, for this summary:\n"), "insights"), headline_chars)
    return rows.select("table", "insights", "headline", "date", "insights_by_model", "headline_by_model")
