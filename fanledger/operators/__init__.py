"""The platform's jobs, each a function from tables to a DataFrame.

Every job takes ``(spark, source, **parameters)`` where ``source`` is a folder
of Parquet tables or a :class:`fanledger.Tables` catalogue.
"""

import os as _os


def expected_sql() -> dict[str, str]:
    """DuckDB SQL stating what each exactly-defined job returns, by job
    name, over views named after the tables.  Used to test the jobs."""
    out = {}
    here = _os.path.dirname(__file__)
    for folder in [here, _os.path.join(_os.path.dirname(here), "streaming")]:
        for name in sorted(_os.listdir(folder)):
            if name.endswith(".sql"):
                with open(_os.path.join(folder, name), encoding="utf-8") as fh:
                    out[name[:-4]] = fh.read()
    return out
