"""Every report by name, for the command line: the public functions of the
plan modules that take exactly ``(spark, folder)``."""

from __future__ import annotations

import inspect

from cellsmith.plans import (approx, bootstrap, catalog, classifier, complaints, corpus, feed,
                             loading, matching, related, relations, semantic, service_levels, variants, versions)
from cellsmith.streaming import jobs as streams

_MODULES = [corpus, catalog, semantic, complaints, feed, approx, matching, variants, bootstrap,
            classifier, relations, service_levels, versions, loading, related, streams]


def _is_report(fn) -> bool:
    if not inspect.isfunction(fn):
        return False
    params = list(inspect.signature(fn).parameters.values())
    required = [p for p in params if p.default is inspect.Parameter.empty]
    return [p.name for p in required] == ["spark", "folder"]


REPORTS = {
    name: fn
    for m in _MODULES
    for name, fn in vars(m).items()
    if not name.startswith("_") and _is_report(fn) and fn.__module__ == m.__name__
}
