"""Tests for dispatch, using synthetic messages and fake senders confined to a temporary directory."""

from datetime import timedelta

import pytest

from tallywatch.plans.dispatch import DRY_RUN_SENDERS, dispatch
from tallywatch.schemas import DISPATCH_LOG, OUTBOX
from tests.helpers import (
    TODAY,
    Stopped,
    utc_timestamp,
    to_multiset,
    make_df,
    recorded_shuffles,
    rows,
    stopped_after_publishing,
)


def make_message_row(post_id, sheet_id, channel, status, enabled=True):
    poll_ts = utc_timestamp("09:00") - timedelta(minutes=post_id)
    return (
        post_id,
        sheet_id,
        poll_ts,
        TODAY,
        "Avia",
        channel,
        enabled,
        status,
        None,
        "{}",
    )


def test_dispatches_each_message_once_and_in_order_across_restart(store, tmp_path):
    outbox = [
        make_message_row(n, 1, "chat", "refuse" if n == 6 else "same")
        for n in range(10)
    ]
    outbox += [
        make_message_row(3, 1, "social", "off", enabled=False),
        make_message_row(3, 2, "social", "other"),
    ]
    with store.run() as run:
        run.append(OUTBOX, make_df(OUTBOX, outbox).repartition(4))
    output_dir = str(tmp_path)

    def send(message):
        with open(f"{output_dir}/sheet-{message.sheet_id}", "a") as log_file:
            log_file.write(f"{message.post_id} ")
        if message.status == "refuse":
            raise ConnectionError("refused")
        return f"receipt {message.post_id}"

    senders = {"chat": send, "social": send}
    with stopped_after_publishing(), pytest.raises(Stopped):
        dispatch(store, senders, messages_per_wave=4)
    assert store.read(DISPATCH_LOG).count() == 6
    dispatch(store, senders, messages_per_wave=4)
    index_before_rerun = store.index()
    dispatch(store, senders)

    assert store.index() == index_before_rerun
    assert (tmp_path / "sheet-1").read_text() == "9 8 7 6 5 4 3 2 1 0 "
    assert (tmp_path / "sheet-2").read_text() == "3 "
    log_df = store.read(DISPATCH_LOG)
    assert to_multiset(log_df, "outcome", "error") == {
        ("sent", None): 10,
        ("failed", "ConnectionError: refused"): 1,
        ("dry_run", None): 1,
    }
    assert rows(log_df.where("sheet_id = 2"), "receipt") == [("receipt 3",)]


def test_single_batch_is_shuffled_once_and_dry_runs_skip_shuffle(store):
    outbox = [
        make_message_row(n, n % 5, "chat", "same", enabled=n < 30) for n in range(100)
    ]
    with store.run() as run:
        run.append(OUTBOX, make_df(OUTBOX, outbox))
    with recorded_shuffles() as shuffles:
        dispatch(store, DRY_RUN_SENDERS)
    assert to_multiset(store.read(DISPATCH_LOG), "outcome") == {
        ("sent",): 30,
        ("dry_run",): 70,
    }
    assert [shuffle.n_rows for shuffle in shuffles if "payload" in shuffle.columns] == [
        30
    ]
