"""DuckDB SQL equivalents of the ``scoring`` jobs that do not require a fitted model."""

from holdfast.plans.inputs_sql import SCORED_MEMBERS

PUBLISH_SCORED_MEMBERS = f"""
SELECT *, (churn_probability > 0.5)::INT AS churn_predicted FROM ({SCORED_MEMBERS})
"""
