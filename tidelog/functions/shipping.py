"""Shipping Python helpers to executors.

Arrow UDFs and state functions run on executors, which need their code. The
modules that define such code register themselves here so cloudpickle sends
them by value with each job; executors then need no separate install of
this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
