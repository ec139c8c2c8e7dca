"""Simulate executor loss by removing shuffle outputs from the map output tracker in every pipeline stage."""

import threading
from contextlib import contextmanager

import corpus_pipeline


@contextmanager
def losing_shuffle_outputs(spark):
    """Unregister each new shuffle's map outputs once, as soon as any are available. Yield the affected shuffle IDs."""
    tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()
    lost_shuffle_ids = set()
    stop_event = threading.Event()

    def get_shuffle_ids():
        return set(map(int, tracker.shuffleStatuses().keys().mkString(" ").split()))

    def drop_shuffle_outputs(preexisting_ids):
        while not stop_event.wait(0.01):
            for shuffle_id in get_shuffle_ids() - preexisting_ids - lost_shuffle_ids:
                status = tracker.shuffleStatuses().get(shuffle_id)
                if status.isDefined() and status.get().numAvailableMapOutputs():
                    status.get().removeOutputsOnExecutor("driver")
                    lost_shuffle_ids.add(shuffle_id)

    thread = threading.Thread(target=drop_shuffle_outputs, args=[get_shuffle_ids()])
    thread.start()
    try:
        yield lost_shuffle_ids
    finally:
        stop_event.set()
        thread.join()


def test_pipeline_output_is_unchanged_after_shuffle_loss(spark, sample_dir):
    expected = corpus_pipeline.run(spark, sample_dir).collect()
    with losing_shuffle_outputs(spark) as lost_shuffle_ids:
        actual = corpus_pipeline.run(spark, sample_dir).collect()
    assert len(lost_shuffle_ids) > 10 and sorted(actual) == sorted(expected)
