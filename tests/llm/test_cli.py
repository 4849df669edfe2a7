import pytest
from pyspark.errors import AnalysisException

from starmart.llm.cli import main
from starmart.llm.queries import quality_verdicts
from tests.support import bag


def test_job_writes_full_result_and_fails_if_output_exists(spark, small_data, tmp_path):
    args = ["quality_verdicts", small_data, str(tmp_path / "verdicts")]
    main(args)
    assert bag(spark.read.parquet(args[-1])) == bag(quality_verdicts(spark, small_data))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(args)
