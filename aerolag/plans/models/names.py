"""Register a store's tables and the staging view as temporary views for Spark SQL."""

from aerolag.plans.models.staging import STAGING_VIEW, stage_flights
from aerolag.plans.models.summary import SUMMARY_TABLE, sort_by_delay_rate
from aerolag.storage.files import HadoopFileSystem
from aerolag.storage.history import FLIGHTS_TABLE, read_stored
from aerolag.storage.store import Store

_OPEN_STORE_SETTING = "spark.aerolag.openStore"


def open_store(store: Store) -> list[str]:
    """Register temp views for the store's tables and staged flights, and return the view names.

    This is read-only and depends only on the store. The views are refreshed by loads, merges and
    builds in this session. Reopen the store to pick up writes from other jobs.
    """
    commit_dirs = HadoopFileSystem(store.spark, store.root).find(
        store.root, "*/commits"
    )
    table_names = [commit_dir.partition("/")[0] for commit_dir in commit_dirs]
    views = {
        name: read_stored(store, name)
        for name in table_names
        if name.isidentifier() and store.table(name).exists()
    }
    if FLIGHTS_TABLE in views:
        views[STAGING_VIEW] = stage_flights(views[FLIGHTS_TABLE])
    if SUMMARY_TABLE in views:
        views[SUMMARY_TABLE] = sort_by_delay_rate(views[SUMMARY_TABLE])
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    store.spark.conf.set(_OPEN_STORE_SETTING, store.root)
    return sorted(views)


def refresh_views(store: Store) -> None:
    """Recreate the temp views on the latest data if this store is open in the session."""
    if store.spark.conf.get(_OPEN_STORE_SETTING, None) == store.root:
        open_store(store)
