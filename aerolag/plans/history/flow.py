"""End-to-end flight history pipeline. Every step is safe to interrupt and rerun."""

import logging

from pyspark.sql import DataFrame

from aerolag.plans.history.audit import audit_store
from aerolag.plans.history.load import load_code_list_files, load_flight_files
from aerolag.plans.models.build import build_models
from aerolag.plans.models.publish import ServingStore, publish_tables
from aerolag.storage.history import FlightHistory
from aerolag.storage.store import Store

logger = logging.getLogger(__name__)


def load_history(csv_dir: str, store: Store, **options: bool) -> DataFrame:
    """Load ``airlines.csv``, ``airports.csv`` and all of ``flights*`` once; return the audit.

    A table that is already completely loaded is left alone without its files being read. One
    whose load stopped midway was never committed, and is loaded again. Records that cannot be
    loaded are quarantined. The ``options`` are those of ``load_flight_files``.
    """
    load_code_list_files(csv_dir, store, **options)
    load_flight_files(csv_dir, store, **options)
    return audit_store(store)


def serve_history(
    csv_dir: str, store: Store, serving: ServingStore, **options: bool
) -> dict[str, int]:
    """Load and audit the flight files, build the models and publish the delay summary.

    Returns the verified row count of each published table.
    """
    load_flight_files(csv_dir, store, **options)
    logger.info("loaded %s", audit_store(store, ["flights"]).first())
    build_models(FlightHistory(store).read(), store)
    return publish_tables(store, serving)
