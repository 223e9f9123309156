import pytest

from starloom.streaming.runner import run_available_now
from tests.compare import collect_sorted_rows
from tests.support import StreamSource, get_physical_plan


def test_failed_batch_raises_original_error_and_is_replayed_unchanged(folder):
    feed = StreamSource(folder / "feed", "id int")
    processed = []
    with pytest.raises(ZeroDivisionError):
        run_available_now(
            feed.send([(1,)]), folder / "progress", lambda df, batch_id: 1 / batch_id
        )
    stream = feed.send([(2,)])
    run_available_now(
        stream,
        folder / "progress",
        lambda df, batch_id: processed.append((batch_id, collect_sorted_rows(df))),
    )
    assert processed == [(0, [(1,)]), (1, [(2,)])]


def test_batches_use_adaptive_execution_for_skew_handling(folder):
    stream = StreamSource(folder / "feed", "id int").send([(1,)])
    plans = []
    run_available_now(
        stream,
        folder / "progress",
        lambda df, _: plans.append(get_physical_plan(df.distinct())),
    )
    assert plans[0].startswith("AdaptiveSparkPlan")
