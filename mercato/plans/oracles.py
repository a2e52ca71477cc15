"""Registry of the DuckDB SQL that states each job's result.

Every job module keeps its SQL as top-level constants named after the
query (``CROSS_SELL_KPIS_SQL`` for ``cross_sell_kpis``); this module gathers
them by name.
"""

from __future__ import annotations

from mercato.plans import (
    basket_jobs,
    catalog_jobs,
    customer_jobs,
    matching_jobs,
    offer_jobs,
    recommend_jobs,
    rule_jobs,
)

_MODULES = (basket_jobs, catalog_jobs, customer_jobs, matching_jobs, offer_jobs, recommend_jobs, rule_jobs,)


def _collect() -> dict[str, str]:
    out = {}
    for module in _MODULES:
        for name, value in vars(module).items():
            if name.endswith("_SQL") and not name.startswith("_") and isinstance(value, str):
                out[name[: -len("_SQL")].lower()] = value
    out["cross_sell_batch"] = out["cross_sell_kpis"]
    return out


ORACLE_SQL: dict[str, str] = _collect()
