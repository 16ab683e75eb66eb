"""Each report computed by Spark equals its declarative SQL statement run by DuckDB.

The comparison runs on the small dataset and on the odd one, which holds
NULLs, repeated rows and repeated keys.
"""

import pytest

from subrev import jobs
from tests.compare import check_against_sql
from tests.conftest import sf_dir
from tests.statements import sql_for

REPORTS = [name for name in dir(jobs) if not name.startswith("_") and callable(getattr(jobs, name))
           and sql_for(name) is not None]


def test_every_model_has_a_statement():
    for name in ("stg_payments", "int_mrr_movements", "fct_mrr_by_month", "dim_customers", "fct_churn",
                 "fct_payments", "dim_plans"):
        assert name in REPORTS


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", REPORTS)
def test_report_matches_sql(spark, name, dataset):
    folder = sf_dir(dataset)
    check_against_sql(getattr(jobs, name)(spark, folder), sql_for(name), folder)
