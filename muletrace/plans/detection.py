"""Detection pipelines that define the dependencies between signals. Shared stages are materialized."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest

from muletrace.operators import (
    cashout,
    communities,
    cycles,
    degrees,
    drain,
    rings,
    scoring,
    similarity,
)
from muletrace.operators.accounts import filter_between_accounts
from muletrace.operators.association import find_associated_accounts
from muletrace.operators.buckets import choose_bucket_count, stored_by
from muletrace.operators.relational import bloom_filter, skew_join
from muletrace.plans.stages import StagedRun, stage
from muletrace.rules import (
    AS_RUN_RULES,
    SPECIFIED_RULES,
    AsRunRules,
    Rules,
    SimilarityRule,
)
from muletrace.sources.scratch import interim_scope, materialize


class Network(StagedRun):
    """Transactions and community assignments, with the aggregates shared by both rule sets."""

    def __init__(self, tx: DataFrame, nodes: DataFrame) -> None:
        super().__init__(tx)
        self.nodes = nodes

    @stage
    def buckets(self) -> int:
        """Bucket count for tables that scale with transaction volume; 0 means shuffle instead of bucketing."""
        return choose_bucket_count(self.tx)

    @stage
    def degrees(self) -> DataFrame:
        """Every account with its ``out_degree`` and ``in_degree``."""
        with interim_scope() as in_outer_scope:
            account_degrees = degrees.account_degrees(self.tx, self.buckets)
            return in_outer_scope(
                stored_by, account_degrees, "degrees", "account_id", self.buckets
            )

    @property
    def relays(self) -> DataFrame:
        """IDs of accounts that both send and receive. Only these can forward funds."""
        return degrees.relays(self.degrees).select("account_id")

    @stage
    def community_flows(self) -> DataFrame:
        """Internal, outgoing and cash-out totals per community."""
        with interim_scope() as in_outer_scope:
            flows = communities.community_flows(self.tx, self.nodes, self.buckets)
            return in_outer_scope(materialize, flows, "community-flows")

    def members(self, selected_communities: DataFrame) -> DataFrame:
        """Return the accounts in ``selected_communities`` that have at least one transaction."""
        ids = selected_communities.select("community_id")
        members = skew_join(
            bloom_filter(self.nodes, ids, "community_id"),
            ids,
            "community_id",
            "left_semi",
        )
        members = materialize(members, "listed-members")
        active_accounts = bloom_filter(
            self.degrees, members.select("account_id"), "account_id"
        )
        return materialize(
            communities.active_members(members, active_accounts), "members"
        )

    def receiver_sets(self, rule: SimilarityRule) -> similarity.ReceiverSets:
        """Return the receiver sets for the similarity search, memoized per ``rule``."""
        build_sets = partial(
            similarity.receiver_sets,
            self.tx,
            rule,
            degrees=self.degrees,
            buckets=self.buckets,
        )
        return self.once(rule, build_sets)

    def with_community_statistics(self, accounts: DataFrame) -> DataFrame:
        """Enrich ``accounts`` with their community and its internal transaction count and amount."""
        statistics = communities.community_statistics(self.community_flows)
        return communities.with_community_statistics(
            accounts, self.nodes, statistics, self.buckets
        )


class _TwoPassDetection(StagedRun, ABC):
    """Base class for both rule sets: flag accounts on independent signals, then flag their associates."""

    def __init__(self, network: Network, rules: Rules | AsRunRules) -> None:
        super().__init__(network.tx)
        self.network = network
        self.rules = rules

    @abstractmethod
    def _first_pass_signals(self) -> dict[str, Callable[[], DataFrame]]:
        """Map each signal name to a callable that returns the accounts it flags."""

    @stage
    def cashout_legs(self) -> DataFrame:
        """Both legs of every matched transfer and cash-out pair."""
        return materialize(
            cashout.matched_legs(self.tx, self.rules.cashout, self.network.relays),
            "cashout-legs",
        )

    @stage
    def first_pass(self) -> DataFrame:
        """Accounts flagged by any independent signal, with one flag column per signal."""
        signals = self._first_pass_signals()
        accounts_by_signal = dict(
            zip(signals, self.together(*signals.values()), strict=True)
        )
        return materialize(scoring.build_flag_table(accounts_by_signal), "first-pass")

    @stage
    def associates(self) -> DataFrame:
        """Unflagged accounts that transact with at least ``min_bad_neighbors`` first-pass accounts."""
        first_pass = self.first_pass
        with interim_scope() as in_outer_scope:
            associates = find_associated_accounts(
                self.tx, first_pass, self.rules.min_bad_neighbors, self.network.buckets
            )
            return in_outer_scope(materialize, associates, "associates")

    @property
    def flagged(self) -> DataFrame:
        """First-pass accounts and their associates, with ``flagged_pass`` and ``signal_count``."""
        signal_count = " + ".join(
            name for name in self.first_pass.columns if name != "account_id"
        )
        first_pass = self.first_pass.selectExpr(
            "account_id", "1 AS flagged_pass", f"{signal_count} AS signal_count"
        )
        return first_pass.union(
            self.associates.selectExpr(
                "account_id", "2 AS flagged_pass", "1 AS signal_count"
            )
        )


class Detection(_TwoPassDetection):
    """Detection with the specified rules: six first-pass signals, two second-pass signals and a risk score."""

    def __init__(self, network: Network, rules: Rules = SPECIFIED_RULES) -> None:
        super().__init__(network, rules)

    def _first_pass_signals(self) -> dict[str, Callable[[], DataFrame]]:
        return {
            "fan_out": lambda: self.fan_outliers.filter("direction = 'out'"),
            "fan_in": lambda: self.fan_outliers.filter("direction = 'in'"),
            "drain": lambda: self.draining_payments,
            "transfer_cashout": lambda: self.cashout_legs,
            "in_suspicious_ring": lambda: self.ring_members,
            "in_cycle": lambda: self.cycle_links.selectExpr("name_orig AS account_id"),
        }

    @stage
    def fan_outliers(self) -> DataFrame:
        """Accounts with an unusually high degree, per ``direction``."""
        outliers = degrees.percentile_outliers(
            self.network.degrees, self.rules.fan_percentile
        )
        return materialize(outliers, "fan-outliers")

    @stage
    def draining_payments(self) -> DataFrame:
        """Payments that nearly emptied an account soon after it received funds."""
        payments = drain.draining_payments(
            self.tx, self.rules.drain, self.network.relays
        )
        return materialize(payments, "draining-payments")

    @stage
    def inward_members(self) -> DataFrame:
        """Active accounts in communities with enough internal flow to be ring candidates."""
        flows, _ = self.together(
            lambda: self.network.community_flows, lambda: self.network.degrees
        )
        return self.network.members(
            rings.filter_ring_candidates(flows, self.rules.ring)
        )

    @stage
    def rings(self) -> DataFrame:
        """Communities classified as suspicious rings."""
        members = self.inward_members
        return materialize(
            rings.find_rings(self.network.community_flows, members, self.rules.ring),
            "rings",
        )

    @stage
    def ring_members(self) -> DataFrame:
        """Accounts that belong to a suspicious ring."""
        return materialize(
            rings.get_ring_members(self.rings, self.inward_members), "ring-members"
        )

    @stage
    def cycle_links(self) -> DataFrame:
        """The edges of time-ordered cycles."""
        return cycles.cycle_links(self.tx, self.network.degrees, self.rules.cycle)

    @property
    def flagged_transactions(self) -> DataFrame:
        """The transactions between flagged accounts."""
        return filter_between_accounts(self.tx, self.flagged)

    @stage
    def lookalikes(self) -> DataFrame:
        """Accounts that rank among a flagged account's top-k most similar unflagged accounts."""
        receiver_sets, flagged = self.together(
            lambda: self.network.receiver_sets(self.rules.similarity),
            lambda: self.flagged,
        )
        matches = similarity.find_top_k_similar(
            receiver_sets.only(flagged), receiver_sets.without(flagged)
        )
        return similarity.summarize_matches(matches, "similar_id")

    @stage
    def scores(self) -> DataFrame:
        """Every account with its eight flags and ``risk_score``."""
        lookalikes = self.lookalikes
        second_pass = scoring.build_flag_table(
            {"guilt_by_association": self.associates, "similar_to_flagged": lookalikes}
        )
        # Materialize before the join, or Spark would shuffle all accounts to match the aggregation's partitioning.
        second_pass = materialize(second_pass, "second-pass")
        flags = scoring.with_flags(
            self.network.degrees.select("account_id"), self.first_pass, second_pass
        )
        return stored_by(
            scoring.with_risk_score(flags), "scores", "account_id", self.network.buckets
        )


class AsRunDetection(_TwoPassDetection):
    """Detection with the as-run rules: four first-pass signals, the same second pass and no risk score."""

    def __init__(self, network: Network, rules: AsRunRules = AS_RUN_RULES) -> None:
        super().__init__(network, rules)

    def _first_pass_signals(self) -> dict[str, Callable[[], DataFrame]]:
        return {
            "fan_in": lambda: self.network.degrees.filter(
                col("in_degree") > self.rules.fan_in_limit
            ),
            "drain": lambda: self.draining_payments,
            "transfer_cashout": lambda: self.cashout_legs,
            "dense_community": lambda: self.dense_members,
        }

    @stage
    def draining_payments(self) -> DataFrame:
        """Payments that left an account with a low balance around the time it received funds."""
        payments = drain.low_balance_payments(
            self.tx, self.rules.drain, self.network.relays
        )
        return materialize(payments, "draining-payments")

    @property
    def community_profiles(self) -> DataFrame:
        """Each community's statistics and its ``dense_flag``."""
        return communities.cashout_profiles(
            self.network.community_flows, self.rules.dense
        )

    @property
    def dense_members(self) -> DataFrame:
        """All accounts in dense communities, with or without transactions."""
        dense_communities = self.community_profiles.filter("dense_flag = 1").select(
            "community_id"
        )
        return skew_join(
            self.network.nodes, dense_communities, "community_id", "left_semi"
        )

    @stage
    def similar_pairs(self) -> DataFrame:
        """Each account's top-k most similar accounts, flagged or not."""
        receiver_sets = self.network.receiver_sets(self.rules.similarity)
        return materialize(
            similarity.find_top_k_similar(receiver_sets, receiver_sets), "similar-pairs"
        )

    @stage
    def lookalikes(self) -> DataFrame:
        """Unflagged accounts whose own top-k most similar accounts include a flagged account."""
        pairs, flagged = self.together(lambda: self.similar_pairs, lambda: self.flagged)
        flagged_matches = skew_join(
            pairs,
            flagged.selectExpr("account_id AS similar_id"),
            "similar_id",
            "left_semi",
        )
        return similarity.summarize_matches(
            flagged_matches.join(flagged, "account_id", "left_anti"), "account_id"
        )

    @property
    def accounts(self) -> DataFrame:
        """Every account with its degrees, its community's statistics and all its flags."""
        similarity_flags = scoring.build_flag_table(
            {"similar_to_flagged": self.lookalikes}
        )
        association_flags = scoring.build_flag_table(
            {"guilt_by_association": self.associates}
        )
        enriched_accounts = self.network.with_community_statistics(self.network.degrees)
        flags = scoring.with_flags(
            enriched_accounts, self.first_pass, association_flags
        )
        any_flag = greatest(*(name for name in flags.columns if name.endswith("_flag")))
        return scoring.with_flags(
            flags.withColumn("flagged", any_flag), similarity_flags
        )
