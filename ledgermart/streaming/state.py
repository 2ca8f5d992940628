"""State store entries that hold a small serialized table of 64-bit integers.

One entry per id would require a Python call per message. Ids that arrive together are mostly
consecutive, so each entry covers a block of ids and is updated with a few vectorized operations.
"""

from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql.streaming.state import GroupState

STATE_SCHEMA = "rows binary"
# Represents null so that pandas columns keep an integer dtype. It is less than any real value.
NULL_SENTINEL = -(2**62)


def merge_into_state(
    state: GroupState,
    chunks: Iterable[pd.DataFrame],
    columns: Sequence[str],
    reduce_fn: Callable[[pd.DataFrame], pd.DataFrame],
) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Merge chunks into a state entry, reducing after each; return its rows before and after."""
    stored_values = np.frombuffer(state.get[0] if state.exists else b"", "<i8")
    before = after = pd.DataFrame(
        stored_values.reshape(-1, len(columns)), columns=columns
    )
    for chunk in chunks:
        after = reduce_fn(pd.concat([after, chunk[columns]]))
    state.update((after[columns].to_numpy("<i8").tobytes(),))
    return before, after
