"""rosterflow: KPI model of weekly field-service roster snapshots on Apache Spark.

The model admits and cleans weekly snapshots, consolidates them to points (store x client),
computes workload, coverage and staffing KPIs by chain, client, region, modality and service,
ranks and compares them over time, explains growth through snapshot diffs, closes months and
checks the results with data-quality and reconciliation rules.
"""

from rosterflow.config import ModelConfig
from rosterflow.plans import catalog as _catalog
from rosterflow.plans.model import DATASETS, RosterModel

__all__ = ["DATASETS", "ModelConfig", "RosterModel"]
del _catalog
