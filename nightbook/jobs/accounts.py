"""Load the staged accounts snapshot."""

import logging

from pyspark.sql import functions as F

from nightbook.jobs.staging import StagingArea
from nightbook.operators.merge import sync_snapshot
from nightbook.operators.staging import ACCOUNT_STAGING
from nightbook.operators.tally import WriteMetrics
from nightbook.run import Run
from nightbook.schemas import ACCOUNTS
from nightbook.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def load_accounts(
    warehouse: Warehouse, run: Run, reactivate: bool = False, allow_empty: bool = False
) -> int:
    """Merge all pending staged accounts as a full snapshot and return the number of merge actions.

    New accounts are inserted, existing ones updated and missing ones deactivated, so there is one action
    per account in the resulting table. With ``reactivate``, an inactive account that reappears is reactivated.

    An empty snapshot would deactivate every account, so it is skipped and 0 is returned unless
    ``allow_empty`` is set. A catalog table is bucketed by ``entity_id``, so only the snapshot is shuffled.
    """

    def merge_snapshot() -> int:
        snapshot = StagingArea(warehouse, ACCOUNT_STAGING, run).take()
        if not allow_empty and snapshot.isEmpty():
            log.warning(
                "accounts: no staged row can be loaded; the table stays as it is"
            )
            return 0
        merged = sync_snapshot(
            warehouse.read(ACCOUNTS), snapshot, ["entity_id"], run, reactivate
        )
        metrics = WriteMetrics(actions=F.count("*"))
        warehouse.overwrite(ACCOUNTS, merged, metrics)
        log.info("accounts: %d merge actions", metrics["actions"])
        return metrics["actions"]

    return warehouse.resumable(f"load accounts at {run.now}", merge_snapshot)
