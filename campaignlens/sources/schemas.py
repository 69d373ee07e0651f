"""Declared schemas of the landed exports and of the tables the jobs write.

Every input is read with one of these schemas; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_D = T.DoubleType()
_B = T.BooleanType()
_DATE = T.DateType()
_TS = T.TimestampNTZType()
_ASSETS = T.ArrayType(T.StructType([T.StructField("asset", _S)]))
_TEXTS = T.ArrayType(_S)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "ads_account": _schema(
        ("account_id", _L), ("account_name", _S), ("currency_code", _S), ("ecl_enabled", _B)),
    "ocid_mapping": _schema(("customer_id", _L), ("ocid", _S)),
    "campaign_settings": _schema(
        ("date", _DATE), ("account_id", _L), ("account_name", _S), ("campaign_id", _L),
        ("campaign_name", _S), ("shopping_disable_product_feed", _B),
        ("shopping_merchant_id", _L), ("bidding_strategy", _S), ("budget_amount", _L),
        ("bidding_strategy_mcv_troas", _D), ("bidding_strategy_troas", _D),
        ("campaign_mcv_troas", _D), ("campaign_troas", _D),
        ("bidding_strategy_mc_tcpa", _L), ("bidding_strategy_tcpa", _L),
        ("campaign_mc_tcpa", _L), ("campaign_tcpa", _L), ("cost", _L), ("conversions", _D),
        ("conversions_value", _D), ("all_conversions_value", _D),
        ("bidding_strategy_system_status", _S), ("advertising_channel_type", _S),
        ("campaign_status", _S)),
    "ad_group_ad": _schema(
        ("aga_id", _L), ("aga_type", _S), ("dmaa_portrait_mkt_imgs", _ASSETS),
        ("dmaa_square_mkt_imgs", _ASSETS), ("dmaa_mkt_imgs", _ASSETS),
        ("dmaa_logo_imgs", _ASSETS), ("dmaa_descriptions", _TEXTS), ("aga_headlines", _TEXTS),
        ("dvra_videos", _ASSETS), ("dvra_long_headlines", _TEXTS), ("dvra_logo_imgs", _ASSETS),
        ("dvra_descriptions", _TEXTS), ("dvra_headlines", _TEXTS), ("account_id", _L),
        ("campaign_id", _L), ("ag_id", _L), ("campaign_name", _S), ("cc_config", _S),
        ("cc_strategy", _S), ("ad_status", _S), ("campaign_status", _S),
        ("advertising_channel_type", _S)),
    "asset": _schema(
        ("account_id", _L), ("asset_id", _L), ("asset_type", _S), ("video_id", _S),
        ("asset_name", _S)),
    "adgroupad_asset_view": _schema(
        ("date", _DATE), ("impressions", _L), ("conversions", _D), ("conversions_value", _D),
        ("clicks", _L), ("ctr", _D), ("cost", _L), ("campaign_id", _L), ("campaign_name", _S),
        ("asset_type_inferred", _S), ("account_id", _L), ("account_name", _S),
        ("asset_id", _L), ("image_url", _S), ("advertising_channel_type", _S)),
    "ad_group_criterion": _schema(
        ("criterion_id", _L), ("ad_group_id", _L), ("account_id", _L), ("criterion_type", _S),
        ("status", _S), ("user_list", _S), ("user_list_type", _S)),
    "audience_metrics": _schema(
        ("date", _DATE), ("campaign_id", _L), ("account_id", _L), ("ag_id", _L),
        ("impressions", _L), ("clicks", _L), ("cost", _L), ("conversions", _D),
        ("conversions_value", _D), ("vt_conversions", _L), ("roas", _D), ("criterion_id", _L),
        ("audience_type", _S), ("audience_name", _S), ("advertising_channel_type", _S),
        ("campaign_status", _S)),
    "conversion_action": _schema(
        ("account_id", _L), ("conversion_action_id", _L), ("conversion_action_name", _S),
        ("attribution_model", _S), ("status", _S), ("category", _S)),
    "campaign_conversion_action_category": _schema(
        ("date", _DATE), ("account_id", _L), ("campaign_id", _L),
        ("conversion_action_category", _S), ("conversion_action_name", _S),
        ("conversion_action", _S), ("number_of_conversions", _D),
        ("advertising_channel_type", _S), ("campaign_status", _S)),
    "change_event": _schema(
        ("account_id", _L), ("date", _TS), ("campaign_id", _L),
        ("resource_change_operation", _S), ("change_resource_type", _S),
        ("advertising_channel_type", _S), ("campaign_status", _S)),
    "fetched_payloads": _schema(
        ("source", _S), ("request_key", _S), ("fetched_at", _TS), ("http_status", T.IntegerType()),
        ("body", _S)),
}

#: What a service answered, one row per request.
SERVICE_REPLIES_SCHEMA = _schema(
    ("request_key", _S), ("source", _S), ("http_status", T.IntegerType()), ("body", _S))

#: What a language model answered, one row per account, report and step.
MODEL_REPLIES_SCHEMA = _schema(
    ("account_id", _L), ("report_name", _S), ("step", _S), ("http_status", T.IntegerType()), ("body", _S))

EXCHANGE_RATES_SCHEMA = _schema(
    ("base_currency", _S), ("target_currency", _S), ("rate", _D), ("date", _DATE))

INSIGHTS_SCHEMA = _schema(("table", _S), ("insights", _S), ("headline", _S), ("date", _DATE))

# JSON shapes of stored HTTP responses.
RATE_PAYLOAD_SCHEMA = "struct<date:string,usd:map<string,double>>"
VIDEO_PAYLOAD_SCHEMA = (
    "struct<items:array<struct<player:struct<embedWidth:string,embedHeight:string>>>>")
