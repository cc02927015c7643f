"""The helpers for code inside tasks."""

import gc
import socket
import sys

from postsignal.operators import batches


def test_a_worker_waives_delayed_acknowledgements_anew_for_every_task(monkeypatch):
    options = []
    monkeypatch.setattr(gc, "freeze", lambda: None)
    monkeypatch.setattr(
        socket.socket,
        "setsockopt",
        lambda self, _, option, value: options.append((self, option)),
    )
    with socket.socket() as unconnected:
        batches.tune_worker()
        batches.tune_worker()
    expected = (
        [socket.TCP_NODELAY, socket.TCP_QUICKACK] * 2 if sys.platform == "linux" else []
    )
    assert [option for owner, option in options if owner is unconnected] == expected
