"""Test that multi-stage jobs return the same rows when a worker's shuffle output is lost."""

from concurrent.futures import ThreadPoolExecutor, wait

import pytest

from corpus_pipeline import run
from starloom.llm.jobs import nearest_embeddings
from tests.compare import collect_sorted_rows


def run_with_shuffle_loss(spark, action):
    """Run ``action`` while repeatedly dropping shuffle output. Return its result and retry count.

    At most one failure is injected per job, and only while that job runs alone, so that no stage
    exceeds Spark's attempt limit.
    """
    jvm_context = spark.sparkContext._jsc.sc()
    host = jvm_context.env().blockManager().blockManagerId().host()
    tracker = spark.sparkContext.statusTracker()
    disrupted_job_stages = {}
    unrelated_job_ids = set(tracker.getActiveJobsIds())
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(action)
        while not wait([future], timeout=0.005).done:
            active_job_ids = list(set(tracker.getActiveJobsIds()) - unrelated_job_ids)
            if (
                len(active_job_ids) == 1
                and active_job_ids[0] not in disrupted_job_stages
            ):
                jvm_context.dagScheduler().workerRemoved(
                    "worker", host, "lost for the test"
                )
                disrupted_job_stages[active_job_ids[0]] = list(
                    tracker.getJobInfo(active_job_ids[0]).stageIds
                )
    stages = [
        tracker.getStageInfo(stage_id)
        for ids in disrupted_job_stages.values()
        for stage_id in ids
    ]
    return future.result(), sum(stage.currentAttemptId for stage in stages if stage)


@pytest.mark.parametrize("job", [run, nearest_embeddings])
def test_results_are_unchanged_after_shuffle_loss(spark, samples, configure, job):
    # Use more tasks than cores so that some have yet to fetch their shuffle input when it is lost.
    num_tasks = spark.sparkContext._jvm.Runtime.getRuntime().availableProcessors() + 2

    def run_job():
        return collect_sorted_rows(job(spark, str(samples / "sf0.001")))

    expected = run_job()
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": str(num_tasks),
        }
    )
    actual, retries = run_with_shuffle_loss(spark, run_job)
    assert retries > 0
    assert expected and actual == expected
