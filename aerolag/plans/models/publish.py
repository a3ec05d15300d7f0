"""Publish small tables to the serving store used by dashboards."""

import logging
from collections.abc import Sequence

from aerolag.plans.models.summary import SUMMARY_TABLE
from aerolag.storage.database import Database
from aerolag.storage.serving import ServingFolder
from aerolag.storage.store import Store

logger = logging.getLogger(__name__)

ServingStore = ServingFolder | Database


class PublishError(RuntimeError):
    """Raised when a published table's row count does not match its source."""


def publish_tables(
    source: Store | Database,
    serving_store: ServingStore,
    table_names: Sequence[str] = (SUMMARY_TABLE,),
) -> dict[str, int]:
    """Overwrite tables in ``serving_store`` and return the published row count for each.

    Empty source tables are skipped so that a failed build cannot wipe the dashboard's data.
    """
    row_counts = {}
    for name in table_names:
        source_df = source.read(name)
        expected_count = source_df.count()
        if not expected_count:
            logger.warning("%s is empty, so the served table stays as it is", name)
            continue
        published_count = serving_store.save(name, source_df).count()
        if published_count != expected_count:
            raise PublishError(
                f"{name} has {expected_count} rows, but {published_count} are served"
            )
        row_counts[name] = published_count
    return row_counts
