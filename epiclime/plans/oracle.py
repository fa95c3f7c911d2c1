"""Reference SQL of the report queries, gathered for the query registry.

Each statement lives beside the code of its query; this module only
collects them by query name.
"""

from epiclime.operators import log_summary, result_log
from epiclime.plans import reporting

ORACLE_SQL = {
    name.removesuffix("_SQL").lower(): sql
    for module in (reporting, result_log, log_summary)
    for name, sql in vars(module).items()
    if name.endswith("_SQL")
}
