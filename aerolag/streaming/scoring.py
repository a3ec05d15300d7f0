"""Streaming inference of departure delay probability for airborne flights."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from aerolag.learning.inputs import CALLSIGN_INPUTS
from aerolag.learning.model import DelayModel, TrainingSet, logistic_regression
from aerolag.plans.models.staging import stage_flights
from aerolag.plans.reports.live import with_flight_designator
from aerolag.sources.state_feed import positions
from aerolag.sources.tables import read_table
from aerolag.storage.layouts import by_day
from aerolag.storage.scratch import scratch_store
from aerolag.storage.store import Store
from aerolag.streaming.batches import MicroBatch, start_job
from aerolag.streaming.landing import replay_table

LIVE_MODEL = "live_delay_model"
SCORES_TABLE = "live_delay_scores"

_VECTOR_COLUMNS = ("response_id", "vector_no", "fetched_at", "callsign")


def start_live_scoring(
    responses: DataFrame,
    flights: DataFrame,
    airlines: DataFrame,
    store: Store,
    *,
    every: str | None = None,
) -> StreamingQuery:
    """Append a delay probability for every position in a stream of snapshots.

    The model is trained on ``flights`` only if the store has none, so a restarted job reuses the
    same model. Its features come from the callsign: the airline and the flight number.
    """
    if not DelayModel.exists(store, LIVE_MODEL):
        training_set = TrainingSet.of(stage_flights(flights), CALLSIGN_INPUTS)
        training_set.fit(logistic_regression()).save(store, LIVE_MODEL)
    model = DelayModel.load(store, LIVE_MODEL)
    scores_table = store.table(SCORES_TABLE, by_day("fetched_at"))

    def score_batch(batch: MicroBatch) -> None:
        scored_df = model.score(
            with_flight_designator(batch.rows, airlines), "delay_probability"
        )
        batch.append_to(scores_table, scored_df.drop("flight_number"))

    stream = positions(responses, "response_id", "vector_no").select(*_VECTOR_COLUMNS)
    return start_job(SCORES_TABLE, stream, store, score_batch, every=every)


def live_delay_scoring_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every airborne flight in the snapshot stream with a model trained on past flights."""
    store = scratch_store(spark, "live-scoring")
    start_live_scoring(
        replay_table(spark, data_dir, "state_responses"),
        read_table(spark, data_dir, "flights"),
        read_table(spark, data_dir, "airlines"),
        store,
    ).awaitTermination()
    return store.read(SCORES_TABLE)
