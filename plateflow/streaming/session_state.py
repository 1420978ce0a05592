"""Per-slot session state for closing sessions in a stream (runs inside ``applyInPandasWithState``).

Sessions are hashed into a fixed number of slots, and each slot's state holds its open sessions as
parallel arrays. One Python call then folds and closes many sessions with vectorised pandas work,
instead of paying the per-group call overhead once per session. This module only depends on
pandas, so its functions can be shipped to executors by value.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd

STATE_SCHEMA = ("sessions array<string>, carts array<int>, completions array<int>, "
                "cents array<bigint>, seen array<bigint>")
OUTPUT_SCHEMA = "session_id string, reached_cart int, completed_order int, cart_cents long"


def session_closer(idle_ms: int):
    """Build the state function: merge events into their slot's open sessions and emit every
    session of the slot that has been idle for ``idle_ms`` of processing time.

    Input rows carry 0/1 ``is_cart`` and ``is_complete`` flags and ``cart_cents``, computed by
    Spark. Flags and the largest cart amount only grow, so a session that receives events after
    it was emitted is simply emitted again later, and readers merge emissions with a maximum.
    """

    def close(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        now = state.getCurrentProcessingTimeMs()
        open_sessions = {}
        if state.exists:
            sessions, carts, completions, cents, seen = state.get
            for i, sid in enumerate(sessions):
                open_sessions[sid] = [carts[i], completions[i], cents[i], seen[i]]
        if not state.hasTimedOut:
            frames = [frame for frame in batches if len(frame)]
            if frames:
                events = pd.concat(frames, ignore_index=True)
                folded = events.groupby("session_id", sort=False).agg(
                    cart=("is_cart", "max"), done=("is_complete", "max"), cents=("cart_cents", "max"))
                for sid, cart, done, top in zip(folded.index, folded["cart"], folded["done"],
                                                folded["cents"]):
                    top = None if pd.isna(top) else int(top)
                    entry = open_sessions.get(sid)
                    if entry is None:
                        open_sessions[sid] = [int(cart), int(done), top, now]
                    else:
                        entry[0] = max(entry[0], int(cart))
                        entry[1] = max(entry[1], int(done))
                        if top is not None:
                            entry[2] = top if entry[2] is None else max(entry[2], top)
                        entry[3] = now
        quiet = [sid for sid, entry in open_sessions.items() if now - entry[3] >= idle_ms]
        if quiet:
            yield pd.DataFrame({
                "session_id": quiet,
                "reached_cart": [open_sessions[s][0] for s in quiet],
                "completed_order": [open_sessions[s][1] for s in quiet],
                "cart_cents": pd.array([open_sessions[s][2] for s in quiet], dtype="Int64"),
            })
            for sid in quiet:
                del open_sessions[sid]
        if open_sessions:
            ids = list(open_sessions)
            state.update((ids, [open_sessions[s][0] for s in ids], [open_sessions[s][1] for s in ids],
                          [open_sessions[s][2] for s in ids], [open_sessions[s][3] for s in ids]))
            oldest = min(open_sessions[s][3] for s in ids)
            state.setTimeoutDuration(max(1, idle_ms - (now - oldest)))
        elif state.exists:
            state.remove()

    return close
