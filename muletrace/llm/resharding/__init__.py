"""Change the number or size of a table's shards with minimal data movement."""

from muletrace.llm.resharding.rewrite import record_size, reshard
from muletrace.llm.resharding.table import ShardedTable
from muletrace.llm.resharding.transfers import Transfer, plan_transfers

__all__ = ["ShardedTable", "Transfer", "plan_transfers", "record_size", "reshard"]
