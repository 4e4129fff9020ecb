"""Library tests. Set ``TEST_DATA_DIR`` to the directory that contains the sample datasets."""

import pytest

pytest.register_assert_rewrite("tests.support")
