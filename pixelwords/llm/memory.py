"""What a Python worker keeps from task to task.

Functions of this package travel to the tasks by value, so each task has module
variables of its own. What is costly to build, such as the ids of words seen
before, is kept in a module that stays loaded in the worker instead.
"""

from __future__ import annotations

import sys
import types

import numpy as np
import xxhash

#: Words whose hashes a worker remembers.
REMEMBERED = 1_000_000


def kept(name: str) -> dict:
    """The dictionary of this name in the running worker; empty when the worker is new."""
    module = sys.modules.setdefault("pixelwords_kept", types.ModuleType("pixelwords_kept"))
    return vars(module).setdefault(name, {})


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of every word."""
    known = kept("word hashes")
    try:
        return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
    except KeyError:
        if len(known) > REMEMBERED:
            known.clear()
        for word in set(words).difference(known):
            known[word] = xxhash.xxh64_intdigest(word)
        return np.fromiter(map(known.__getitem__, words), np.uint64, len(words))
