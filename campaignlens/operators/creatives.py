"""Creative coverage: video references, their aspect ratios and orientation
counts, and per-campaign creative counts.

Video lookups are joined, not looped: each distinct video id is resolved
once against the stored responses, and its ratio is given to every
reference. One widely used video is one key on the small side of a join,
so it does not concentrate the reference rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campaignlens.functions.columns import last_segment, text_to_long, video_label, yes_no
from campaignlens.operators.campaigns import attach_link_ids

COUNTED_LISTS = [
    ("dmaa_descriptions", "dmaa_descriptions_count"),
    ("aga_headlines", "aga_headlines_count"),
    ("dmaa_square_mkt_imgs", "dmaa_square_mkt_imgs_count"),
    ("dmaa_mkt_imgs", "dmaa_mkt_imgs_count"),
    ("dmaa_logo_imgs", "dmaa_logo_imgs_count"),
    ("dmaa_portrait_mkt_imgs", "dmaa_portrait_mkt_imgs_count"),
]
VIDEO_COUNTS = ["landscape_video_count", "square_video_count", "portrait_video_count"]


def explode_video_assets(ads: DataFrame) -> DataFrame:
    """One row per element of each enabled ad's video list, with its 1-based
    position; the asset id is the last path segment read as an integer."""
    rows = ads.select("account_id", "campaign_id", "ag_id", "aga_id",
                      F.posexplode("dvra_videos").alias("pos", "asset"))
    return rows.select("account_id", "campaign_id", "ag_id", "aga_id",
                       (F.col("pos") + 1).cast("int").alias("position"),
                       text_to_long(last_segment("asset")).alias("asset_id"))


def resolve_video_ids(video_assets: DataFrame) -> DataFrame:
    """One video id per asset id across accounts (the greatest when several
    differ; a known id wins over NULL)."""
    return (video_assets.groupBy("asset_id")
            .agg(F.max("video_id").alias("video_id")))


def attach_video_ratios(references: DataFrame, video_assets: DataFrame,
                        ratios: DataFrame) -> DataFrame:
    """Attach the video id (by asset id, across accounts) and the stored ratio to each reference."""
    by_asset = resolve_video_ids(video_assets)
    rows = (references.join(by_asset, "asset_id", "left")
            .join(ratios, "video_id", "left"))
    return rows.select("ag_id", "aga_id", "position", "account_id", "campaign_id", "asset_id",
                       "video_id", "aspect_ratio", "orientation")


def video_asset_labels(reference_ratios: DataFrame) -> DataFrame:
    """Orientation label per referenced video asset; unknown ratios read as
    vertical, as the patched asset report shows them."""
    per_asset = (reference_ratios.filter(F.col("asset_id").isNotNull())
                 .groupBy("asset_id")
                 .agg(F.max("video_id").alias("video_id"),
                      F.max("aspect_ratio").alias("aspect_ratio")))
    return per_asset.select("asset_id", "video_id", "aspect_ratio",
                            video_label("aspect_ratio").alias("label"))


def orientation_counts(reference_ratios: DataFrame) -> DataFrame:
    """Landscape, square and portrait references per (account, campaign)."""
    r = F.col("aspect_ratio")
    return reference_ratios.groupBy("account_id", "campaign_id").agg(
        F.count_if(r > 1).alias("landscape_video_count"),
        F.count_if(r == 1).alias("square_video_count"),
        F.count_if(r < 1).alias("portrait_video_count"))


def creative_counts(ads: DataFrame) -> DataFrame:
    """Summed list sizes per (campaign, name, account); NULL lists count 0."""
    sums = [F.coalesce(F.sum(F.array_size(src)), F.lit(0)).cast("bigint").alias(dst)
            for src, dst in COUNTED_LISTS]
    return ads.groupBy("campaign_id", "campaign_name", "account_id").agg(*sums)


def image_plus_video_flag(df: DataFrame) -> DataFrame:
    """``has_image_plus_video``: a square, logo or portrait image and any video.
    Landscape images do not count."""
    image = ((F.col("dmaa_square_mkt_imgs_count") > 0) | (F.col("dmaa_logo_imgs_count") > 0)
             | (F.col("dmaa_portrait_mkt_imgs_count") > 0))
    video = ((F.col("landscape_video_count") > 0) | (F.col("square_video_count") > 0)
             | (F.col("portrait_video_count") > 0))
    return df.withColumn("has_image_plus_video", yes_no(image & video))


def product_feed_flag(campaign_data: DataFrame) -> DataFrame:
    """Distinct (campaign, account name, feed flag) among report rows."""
    feed = yes_no(F.coalesce((F.col("shopping_disable_product_feed") == F.lit(False))
                             & F.col("shopping_merchant_id").isNotNull(), F.lit(False)))
    return (campaign_data.select("campaign_id", "account_name", feed.alias("has_product_feed"))
            .distinct())


def apply_video_counts(assets_count: DataFrame, counts: DataFrame) -> DataFrame:
    """Overwrite the three video counts by (account, campaign), keep unmatched
    rows' counts, and recompute the image-plus-video flag on every row."""
    new = counts.select("account_id", "campaign_id",
                        *[F.col(c).alias(f"_new_{c}") for c in VIDEO_COUNTS])
    patched = assets_count.join(new, ["account_id", "campaign_id"], "left")
    patched = patched.withColumns({c: F.coalesce(F.col(f"_new_{c}"), F.col(c))
                                   for c in VIDEO_COUNTS})
    return image_plus_video_flag(patched.drop(*[f"_new_{c}" for c in VIDEO_COUNTS]))


ASSETS_COUNT_COLUMNS = [
    "campaign_id", "campaign_name", "account_name", "has_product_feed", "account_id", "ocid",
    "dmaa_descriptions_count", "aga_headlines_count", "dmaa_square_mkt_imgs_count",
    "dmaa_mkt_imgs_count", "dmaa_logo_imgs_count", "dmaa_portrait_mkt_imgs_count",
    "landscape_video_count", "square_video_count", "portrait_video_count",
    "has_image_plus_video",
]


def campaigns_assets_count(ads: DataFrame, campaign_data: DataFrame, links: DataFrame,
                           video_counts: DataFrame) -> DataFrame:
    """Creative counts per campaign of linked accounts that have report rows,
    once per distinct (account name, feed flag) of those rows, with the
    enriched video counts and the image-plus-video flag."""
    counts = attach_link_ids(creative_counts(ads), links, "inner")
    flags = product_feed_flag(campaign_data)
    rows = counts.join(flags, "campaign_id", "inner")
    zeros = rows.withColumns({c: F.lit(0).cast("bigint") for c in VIDEO_COUNTS})
    return apply_video_counts(zeros, video_counts).select(*ASSETS_COUNT_COLUMNS)


def video_aspect_ratio(ads: DataFrame, video_assets: DataFrame, ratios: DataFrame) -> DataFrame:
    """Each campaign's video references from its distinct video lists.

    Identical ordered lists of one campaign count once; asset ids stay text
    and match the asset table as text. A reference without a video id or a
    usable response gets ratio 0.0."""
    lists = (ads.filter(F.array_size("dvra_videos") > 0)
             .select("account_id", "campaign_id",
                     F.transform("dvra_videos", lambda x: F.substring_index(x, "/", -1))
                     .alias("ids"))
             .distinct())
    refs = lists.select("account_id", "campaign_id", F.explode("ids").alias("asset_id"))
    assets = resolve_video_ids(video_assets).select(
        F.col("asset_id").cast("string").alias("asset_id"), "video_id")
    rows = (refs.join(assets, "asset_id", "left")
            .join(ratios.select("video_id", "aspect_ratio"), "video_id", "left"))
    ratio = F.when(F.col("video_id").isNull(), F.lit(0.0)).otherwise(
        F.coalesce(F.col("aspect_ratio"), F.lit(0.0)))
    return rows.select("account_id", "campaign_id", "asset_id", "video_id",
                       ratio.alias("aspect_ratio"))


def account_orientation_mix(reference_ratios: DataFrame) -> DataFrame:
    """Per account, references by orientation and the shares among known ones."""
    o = F.col("orientation")
    agg = reference_ratios.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("references"),
        F.count_if(o == "landscape").alias("landscape"),
        F.count_if(o == "square").alias("square"),
        F.count_if(o == "portrait").alias("portrait"),
        F.count_if(o.isNull()).alias("unknown"))
    known = F.col("landscape") + F.col("square") + F.col("portrait")
    share = {f"{k}_share": F.try_divide(F.col(k).cast("double"), F.when(known > 0, known))
             for k in ("landscape", "square", "portrait")}
    return agg.withColumns(share)


def unused_video_assets(video_assets: DataFrame, references: DataFrame) -> DataFrame:
    """Library video assets that no enabled ad of the same account references."""
    used = references.select("account_id", "asset_id")
    return video_assets.join(used, ["account_id", "asset_id"], "left_anti")


def shared_video_usage(reference_ratios: DataFrame) -> DataFrame:
    """Distinct accounts and campaigns, and references, per resolved video."""
    return (reference_ratios.filter(F.col("video_id").isNotNull())
            .groupBy("video_id")
            .agg(F.count_distinct("account_id").alias("accounts"),
                 F.count_distinct("campaign_id").alias("campaigns"),
                 F.count(F.lit(1)).alias("references")))


def pending_video_lookups(reference_ratios: DataFrame, payloads: DataFrame) -> DataFrame:
    """Referenced video ids with no successful stored response: the work list
    a resumed enrichment run still has to fetch."""
    fetched = (payloads.filter((F.col("source") == "video") & (F.col("http_status") == 200))
               .select(F.col("request_key").alias("video_id")))
    refs = reference_ratios.filter(F.col("video_id").isNotNull())
    return (refs.join(fetched, "video_id", "left_anti")
            .groupBy("video_id").agg(F.count(F.lit(1)).alias("reference_count")))


def approx_distinct_videos_per_account(reference_ratios: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct videos per account."""
    return (reference_ratios.filter(F.col("video_id").isNotNull())
            .groupBy("account_id")
            .agg(F.approx_count_distinct("video_id", rsd).cast("double").alias("distinct_videos")))
