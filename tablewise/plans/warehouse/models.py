"""Warehouse models for site traffic, a parts catalog and populations. Each run fully refreshes every table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from tablewise.datasets import load
from tablewise.functions.text import parse_percent
from tablewise.operators.joins import enrich_join, union_all
from tablewise.operators.ranking import top_k
from tablewise.operators.regression import category_effects
from tablewise.operators.running import number_rows
from tablewise.session import run_concurrently
from tablewise.sources.tables import replace_table, create_scratch_schema

BOT_ID_DIVISOR = 5


def _materialize_models(schema: str, **models: DataFrame) -> list[DataFrame]:
    """Write independent models concurrently and return DataFrames that read from the resulting tables."""
    spark = next(iter(models.values())).sparkSession
    return run_concurrently(
        spark,
        *[
            partial(replace_table, df, f"{schema}.{name}")
            for name, df in models.items()
        ],
    )


def build_traffic_models(
    raw_events: DataFrame, raw_users: DataFrame, schema: str
) -> DataFrame:
    """Stage events and users, label bots, and return daily counts of events, new users, labeled events and bot events.

    Both inputs must have ``user_id`` and ``day`` columns.
    """
    events, users = _materialize_models(
        schema, cleaned_events=raw_events, cleaned_users=raw_users
    )
    labels, daily_events, daily_users = _materialize_models(
        schema,
        bot_labeled_users=users.drop("day").withColumn(
            "is_bot", col("user_id") % BOT_ID_DIVISOR == 0
        ),
        daily_aggregated_events=events.groupBy("day").agg(count("*").alias("n_events")),
        daily_aggregated_users=users.groupBy("day").agg(count("*").alias("n_users")),
    )
    [labeled_events] = _materialize_models(
        schema, bot_labeled_events=enrich_join(events, labels, ["user_id"])
    )
    daily_labeled = labeled_events.groupBy("day").agg(
        count("*").alias("n_labeled"), count_if("is_bot").alias("n_bot_events")
    )
    counts = [
        F.sum(name).alias(name)
        for name in ("n_events", "n_users", "n_labeled", "n_bot_events")
    ]
    totals = (
        union_all([daily_events, daily_users, daily_labeled])
        .groupBy(col("day").alias("event_day"))
        .agg(*counts)
    )
    return totals.filter("n_events > 0").fillna(0)


def sorted_catalog_models(
    spark: SparkSession,
    data_dir: str,
    schema: str | None = None,
    economy_schema: str | None = None,
) -> DataFrame:
    """Build models for all parts, promotional parts, economy parts and the cheapest part, ranked by ascending price."""
    schema = schema or create_scratch_schema(spark, "catalog")
    [parts] = _materialize_models(schema, parts=load(spark, data_dir, "part"))
    price_order = [col("p_retailprice").isNull(), "p_retailprice", "p_partkey"]
    [ranked] = _materialize_models(
        schema, sorted=number_rows(parts, price_order, "place", start=1)
    )

    def rank_within_type(part_type: str) -> DataFrame:
        matching_parts = ranked.filter(col("p_type") == part_type).withColumnRenamed(
            "place", "overall_place"
        )
        return number_rows(matching_parts, ["overall_place"], "place", start=1).drop(
            "overall_place"
        )

    promo, economy, cheapest = run_concurrently(
        spark,
        lambda: replace_table(rank_within_type("PROMO"), f"{schema}.promo"),
        lambda: replace_table(
            rank_within_type("ECONOMY"),
            f"{economy_schema or create_scratch_schema(spark, 'economy')}.economy",
        ),
        lambda: replace_table(top_k(ranked, ["place"], 1), f"{schema}.least"),
    )
    models = {"sorted": ranked, "promo": promo, "economy": economy, "least": cheapest}
    columns = ["p_partkey", "place", "p_retailprice"]
    return union_all(
        df.select(lit(name).alias("model"), *columns) for name, df in models.items()
    )


def continent_stats(
    spark: SparkSession, data_dir: str, schema: str | None = None
) -> DataFrame:
    """Compute each continent's population totals and its fitted effect on its territories' annual population change."""
    schema = schema or create_scratch_schema(spark, "populations")
    raw = load(spark, data_dir, "populations")
    [cleaned] = _materialize_models(
        schema,
        populations=raw.withColumn("change", parse_percent("change_pct")).drop(
            "change_pct"
        ),
    )
    [effects] = _materialize_models(
        schema, continent_effects=category_effects(cleaned, "continent", "change")
    )
    totals = (
        cleaned.dropna(subset=["continent"])
        .groupBy("continent")
        .agg(
            F.sum("pop2018").alias("pop2018"),
            F.sum("pop2019").alias("pop2019"),
            F.sum("change").alias("change_sum"),
            count("change").alias("n_fitted"),
        )
    )
    factors = effects.selectExpr("continent", "effect AS pop_change_factor")
    return replace_table(
        totals.fillna(0).join(factors, "continent", "left"), f"{schema}.continent_stats"
    )
