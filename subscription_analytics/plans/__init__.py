"""The plan catalogue: ranking and list prices of each platform's plans."""

from subscription_analytics.plans.catalogue import (
    DEFAULT_PAID_PLANS,
    PlanCatalogue,
    PlanCatalogueError,
    classify_plan_changes,
)

__all__ = ["DEFAULT_PAID_PLANS", "PlanCatalogue", "PlanCatalogueError", "classify_plan_changes"]
