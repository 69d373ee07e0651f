"""Insight rows written by a language model. All replies and accounts are made up for the tests."""

import json

import pytest

from campaignlens.operators.insight_text import client_model
from campaignlens.plans import jobs, queries
from campaignlens.sources import sinks
from conftest import data_dir


def body(*texts):
    return json.dumps({"parts": [{"text": t} for t in texts]})


def by_table(batch):
    return {r["table"]: r for r in batch.collect()}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_recorded_replies_become_the_insight_rows(spark, scale):
    folder = data_dir(scale)
    first = {r["audit"]: r["account_id"] for r in queries.rank_accounts(spark, folder).collect()
             if r["role"] == "needs_action" and r["rank"] == 1}
    replies = {(r["report_name"], r["step"]): "".join(p["text"] for p in json.loads(r["body"])["parts"]).strip()
               for r in spark.read.parquet(f"{folder}/model_replies.parquet").collect()
               if r["account_id"] == first[r["report_name"]]}
    rows = by_table(jobs.insight_text_llm(spark, folder))
    assert sorted(rows) == ["campaign_data", "campaigns_assets_count"]
    for table, row in rows.items():
        for step in ("insights", "headline"):
            assert row[f"{step}_by_model"] and row[step] == replies[table, step]
    log = spark.read.parquet(f"{jobs.warehouse_root(spark)}/insights").collect()
    assert {r["insights"] for r in rows.values()} <= {r["insights"] for r in log}


def test_prompts_hold_the_findings_and_the_headline_follows_the_summary(spark):
    folder = data_dir("sf0.001")

    def ask(prompt):
        text = "Follows " if "Seen: needs action 1" in prompt else "Lost the summary"
        if prompt.startswith("An audit"):
            text = "Seen: " + prompt[prompt.index("needs action 1"):][:300]
        return 200, json.dumps({"parts": [{"text": text}]})

    rows = by_table(jobs.insight_text_llm(spark, folder, model=client_model(ask)))
    ranked = [r for r in queries.rank_accounts(spark, folder).collect()
              if r["role"] == "needs_action" and r["rank"] == 1]
    for r in ranked:
        row = rows[r["audit"]]
        assert f"({r['account_id']}), passes {r['score'] * 100:.0f}% of checks; campaigns that fail: " in row["insights"]
        assert row["headline"] == "Follows"


@pytest.mark.parametrize("reply", [
    (503, "busy"), (503, body("text of an error")), (200, "[]"), (200, '{"parts":[]}'), (200, body(" ", "\n")),
    (200, body("whole text")[:-2]), (200, body("x" * (sinks.INSIGHT_CHARS + 1)))],
    ids=["error", "error_text", "list", "no_parts", "blank", "truncated", "too_long"])
def test_unusable_replies_leave_the_drafts(spark, reply):
    from datetime import date

    from campaignlens.operators.insight_text import written_insights

    drafts = spark.createDataFrame([("campaign_data", "draft", "head", date(2027, 1, 1))],
                                   "table string, insights string, headline string, date date")
    findings = spark.createDataFrame([("campaign_data", 1, "needs action 1: made up")],
                                     "report_name string, account_id long, findings string")
    rows = written_insights(drafts, findings, client_model(lambda prompt: reply), 400, 49).collect()
    assert [tuple(r) for r in rows] == [("campaign_data", "draft", "head", date(2027, 1, 1), False, False)]
