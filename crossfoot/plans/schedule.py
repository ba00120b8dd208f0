"""Example scheduler entry point for a job with preconfigured recipients."""

from pyspark.sql import DataFrame, SparkSession

from crossfoot.plans.runs import net_alert_from_share

CONTROLLER_EMAIL = "controller@example.org"
CC_EMAILS = ("audit@example.org", "exports@example.org")


def net_alert_for_controller(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the net alert with the share files, addressed to the controller with ``CC_EMAILS`` on CC."""
    return net_alert_from_share(
        spark, data_dir, output_dir, to=[CONTROLLER_EMAIL], cc=CC_EMAILS
    )
