"""railsight: rail ticket-sales and punctuality analytics on Apache Spark.

Every analysis is a lazy ``DataFrame -> DataFrame`` transform built from Spark
built-in expressions, so Catalyst prunes columns, pushes filters into the
Parquet scan and runs aggregations in two phases (map-side partial, then
final) on any cluster size.
"""

from railsight.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
