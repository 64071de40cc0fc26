"""All plans by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from loanbook.plans import (
    analysis,
    cleaning,
    estimates,
    feeds,
    models,
    reporting,
    rule_trials,
    seeding,
    views,
)

PLAN_MODULES = (
    cleaning,
    rule_trials,
    reporting,
    views,
    analysis,
    feeds,
    estimates,
    models,
    seeding,
)


def discover_plans(area: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """The public functions that a module of plans defines."""
    return {
        name: plan
        for name, plan in vars(area).items()
        if inspect.isfunction(plan)
        and plan.__module__ == area.__name__
        and name[0] != "_"
    }


def get_plan_options(plan: Callable[..., DataFrame]) -> list[inspect.Parameter]:
    """The parameters that a plan takes after the session and the input folder."""
    return list(inspect.signature(plan).parameters.values())[2:]


PLANS = {
    name: plan for area in PLAN_MODULES for name, plan in discover_plans(area).items()
}
