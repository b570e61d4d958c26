"""Registry of runnable jobs and reports: public functions whose first parameters are `(spark, data_dir)`."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from walletlake.models import (
    churn,
    clusters,
    lookalikes,
    recommendations,
    redemption,
    spend,
    uplift,
)
from walletlake.plans import (
    daily,
    erasure,
    exchange,
    landing,
    loads,
    repair,
    resume,
    segments,
    upkeep,
)
from walletlake.quality import feeds, stores
from walletlake.records import activity, demographic, promotion, transactions
from walletlake.reports import (
    abuse,
    apps,
    audiences,
    campaigns,
    engagement,
    estimates,
    lookups,
    payments,
    profiles,
)
from walletlake.streaming import landing as landing_streams
from walletlake.streaming import stores as store_streams
from walletlake.streaming import transactions as transaction_streams
from walletlake.streaming import vouchers as voucher_streams

_MODULES = (
    *(daily, landing, loads, resume, repair, erasure, segments, exchange, upkeep),
    *(demographic, activity, promotion, transactions),
    *(feeds, stores),
    *(
        lookups,
        audiences,
        profiles,
        engagement,
        payments,
        apps,
        campaigns,
        abuse,
        estimates,
    ),
    *(landing_streams, store_streams, transaction_streams, voucher_streams),
    *(clusters, churn, spend, redemption, recommendations, lookalikes, uplift),
)

JobRegistry = dict[str, Callable[..., DataFrame]]


def discover_jobs(*modules: ModuleType) -> JobRegistry:
    """Return the job functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
        if list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


JOBS = discover_jobs(*_MODULES)
