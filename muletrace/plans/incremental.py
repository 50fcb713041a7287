"""Incremental table updates from a feed. Each job is idempotent and safe to rerun after an interruption."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, lit

from muletrace.functions.money import money_sum
from muletrace.operators import communities, star
from muletrace.operators.accounts import distinct_accounts
from muletrace.operators.cleaning import has_both_accounts, reject_missing_accounts
from muletrace.operators.feed import get_new_transactions
from muletrace.operators.relational import skew_join
from muletrace.plans.detection import Detection, Network
from muletrace.plans.star_schema import DIM_DATE_SCHEMA
from muletrace.rules import FLAGS, SPECIFIED_RULES, Rules
from muletrace.session import run_concurrently
from muletrace.sources import schemas
from muletrace.sources.schemas import DATE, DOUBLE, INT, LONG, STRING, schema
from muletrace.sources.scratch import materialize, release
from muletrace.sources.tables import KeyedTable, Table

ACCOUNT_SCHEMA = schema(schemas.ACCOUNT_NODE_SCHEMA, is_new=INT)
DATED_TRANSACTION_SCHEMA = schema(schemas.TRANSACTION_SCHEMA, date=DATE)
COMMUNITY_STATS_SCHEMA = schema(
    community_id=LONG, transaction_count=LONG, total_amount=DOUBLE
)
SCORE_SCHEMA = schema(account_id=STRING, **dict.fromkeys(FLAGS, INT), risk_score=INT)


class IncrementalStore:
    """Tables under one directory that are updated incrementally as transactions arrive."""

    def __init__(self, base_dir: str, buckets: int = KeyedTable.buckets) -> None:
        self.accounts = Table(f"{base_dir}/accounts", ACCOUNT_SCHEMA)
        self.transactions = Table(f"{base_dir}/transactions", schemas.FEED_SCHEMA)
        self.facts = Table(
            f"{base_dir}/facts", DATED_TRANSACTION_SCHEMA, partition="date"
        )
        self.dates = Table(f"{base_dir}/dim_date", DIM_DATE_SCHEMA)
        self.community_stats = KeyedTable(
            f"{base_dir}/community_stats",
            COMMUNITY_STATS_SCHEMA,
            ("community_id",),
            buckets,
        )
        self.scores = KeyedTable(
            f"{base_dir}/scores", SCORE_SCHEMA, ("account_id",), buckets
        )
        self.unusable = Table(
            f"{base_dir}/quarantine/unusable", schemas.REJECTED_TRANSACTION_SCHEMA
        )
        self.unexportable = Table(
            f"{base_dir}/quarantine/unexportable", schemas.REJECTED_TRANSACTION_SCHEMA
        )

    def seed(self, network: Network, rules: Rules = SPECIFIED_RULES) -> None:
        """Initialize all tables from a network's transactions and accounts, overwriting existing data."""
        run_concurrently(
            network.tx.sparkSession,
            lambda: self.seed_accounts(network.nodes),
            lambda: self.seed_transactions(network.tx),
            lambda: self.seed_facts(network.tx),
            lambda: self.community_stats.replace(
                communities.community_statistics(network.community_flows)
            ),
            lambda: self.scores.replace(Detection(network, rules).scores),
        )

    def update(self, feed: DataFrame, rules: Rules = SPECIFIED_RULES) -> DataFrame:
        """Apply ``feed`` to all tables and return the new or changed scores."""
        nodes = self.merge_accounts(feed).drop("is_new")
        merged_tx = self.merge_transactions(feed)
        # Use the stored row for each ID in the feed, so that a replay with different values has no effect.
        accepted_tx = materialize(
            merged_tx.join(feed.select("tx_id").distinct(), "tx_id", "left_semi"),
            "accepted",
        )
        self.add_facts(accepted_tx)
        self._extend_dates(feed.sparkSession, star.get_max_complete_step(accepted_tx))
        self.refresh_community_stats(merged_tx, nodes, accepted_tx)
        return self.refresh_scores(Detection(Network(merged_tx, nodes), rules).scores)

    def seed_accounts(self, nodes: DataFrame) -> DataFrame:
        """Initialize the account table from ``nodes``, with ``is_new`` set to 0."""
        return self.accounts.replace(nodes.withColumn("is_new", lit(0)))

    def seed_transactions(self, tx: DataFrame) -> DataFrame:
        """Initialize the transaction table from ``tx``, with a null ``batch_no``."""
        return self.transactions.replace(
            tx.withColumn("batch_no", lit(None).cast("int"))
        )

    def seed_facts(self, tx: DataFrame) -> DataFrame:
        """Initialize the fact table and its date dimension from ``tx``."""
        spark = tx.sparkSession
        facts, _ = run_concurrently(
            spark,
            lambda: self.facts.replace(star.get_exportable_transactions(tx)),
            lambda: self.dates.replace(
                star.build_date_dimension(spark, star.get_max_complete_step(tx))
            ),
        )
        return facts

    def merge_accounts(self, feed: DataFrame) -> DataFrame:
        """Insert new accounts from valid feed rows with a null ``community_id``; return all accounts."""
        incoming_accounts = distinct_accounts(
            feed.filter(has_both_accounts())
        ).selectExpr("account_id", "bigint(NULL) AS community_id", "1 AS is_new")
        return self._merge(self.accounts, incoming_accounts, "account_id", feed)

    def merge_transactions(self, feed: DataFrame) -> DataFrame:
        """Insert new valid feed rows, deduplicated by ``tx_id``; return all transactions."""
        return self._merge(
            self.transactions, feed.filter(has_both_accounts()), "tx_id", feed
        )

    def add_facts(self, feed: DataFrame, loaded: DataFrame | None = None) -> DataFrame:
        """Append exportable feed rows, including late arrivals, to their date partitions; return all facts.

        Only the affected partitions are read or written. IDs in ``loaded`` are skipped as replays, even if the
        original row never reached the fact table. Rows that can't be exported are quarantined.
        """
        new_tx = feed if loaded is None else get_new_transactions(feed, loaded)
        facts, _ = run_concurrently(
            feed.sparkSession,
            lambda: self.facts.insert_missing(
                star.get_exportable_transactions(new_tx), "tx_id"
            ),
            lambda: self.unexportable.insert_missing(star.unexportable(feed), "tx_id"),
        )
        return facts

    def backfill_facts(
        self, feed: DataFrame, loaded: DataFrame | None = None
    ) -> DataFrame:
        """Run ``add_facts``, extend the date dimension and return before and after row counts per date."""
        spark = feed.sparkSession
        initial_counts = (
            self.facts.read(spark).groupBy("date").agg(count("*").alias("rows_before"))
        )
        before = materialize(initial_counts, "facts-before")
        updated_totals = (
            self.add_facts(feed, loaded)
            .groupBy("date")
            .agg(
                count("*").alias("rows_after"),
                money_sum("amount").alias("total_amount"),
                F.max("step").alias("last_step"),
            )
        )
        after = materialize(updated_totals, "facts-after")
        self._extend_dates(spark, after.agg(F.max("last_step")).first()[0] or 0)
        return (
            after.join(before, "date", "left")
            .fillna(0, ["rows_before"])
            .selectExpr(
                "date",
                "rows_before",
                "rows_after - rows_before AS rows_added",
                "rows_after",
                "total_amount",
            )
        )

    def refresh_community_stats(
        self, merged_tx: DataFrame, nodes: DataFrame, feed: DataFrame
    ) -> DataFrame:
        """Recompute statistics from ``merged_tx`` for communities with internal transactions in ``feed``.

        Storing totals rather than increments keeps this idempotent. Returns the whole table with
        each row's ``outcome``: inserted, updated or unchanged.
        """
        affected_communities = (
            communities.internal_transactions(feed, nodes)
            .select("community_id")
            .distinct()
        )
        members = materialize(
            skew_join(nodes, affected_communities, "community_id", "left_semi"),
            "touched-members",
        )
        new_stats = communities.community_statistics(
            communities.community_flows(merged_tx, members)
        )
        old_stats = self.community_stats.read(feed.sparkSession)
        changes = materialize(
            new_stats.join(
                old_stats.selectExpr("community_id", "transaction_count AS old"),
                "community_id",
                "left",
            )
            .filter("NOT transaction_count <=> old")
            .withColumn("outcome", expr("IF(old IS NULL, 'inserted', 'updated')")),
            "community-changes",
        )
        release(members)
        outcomes = changes.select("community_id", "outcome")
        merged_stats = self.community_stats.upsert(changes)
        return merged_stats.join(outcomes, "community_id", "left").fillna(
            "unchanged", ["outcome"]
        )

    def refresh_scores(self, scores: DataFrame) -> DataFrame:
        """Upsert new or changed rows from a detection run; return their ``old_score`` and ``new_score``.

        The run must cover all transactions: percentiles, rings and the second pass can change the score of
        an account with no new transactions. Accounts whose flags changed but add up to the same score
        are upserted but not returned.
        """
        old_scores = self.scores.read(scores.sparkSession).select(
            "account_id",
            array(*FLAGS).alias("old_flags"),
            col("risk_score").alias("old_score"),
        )
        changed_rows = scores.join(old_scores, "account_id", "left").filter(
            ~array(*FLAGS).eqNullSafe(col("old_flags"))
        )
        changes = materialize(changed_rows.drop("old_flags"), "score-changes")
        self.scores.upsert(changes)
        score_changes = changes.filter("NOT risk_score <=> old_score")
        return score_changes.selectExpr(
            "account_id", "old_score", "risk_score AS new_score"
        )

    def _extend_dates(self, spark: SparkSession, last_step: int) -> None:
        self.dates.insert_missing(
            star.build_date_dimension(spark, last_step), "date_key"
        )

    def _merge(
        self, table: Table, incoming_rows: DataFrame, key: str, feed: DataFrame
    ) -> DataFrame:
        merged, _ = run_concurrently(
            feed.sparkSession,
            lambda: table.insert_missing(incoming_rows, key),
            lambda: self.unusable.insert_missing(
                reject_missing_accounts(feed), "tx_id"
            ),
        )
        return merged
