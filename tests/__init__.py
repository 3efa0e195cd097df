"""Library tests. ``TEST_DATA_DIR`` points to the directory containing the sample fleet datasets."""

import pytest

pytest.register_assert_rewrite("tests.support")
