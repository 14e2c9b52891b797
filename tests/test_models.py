import math
import re

import numpy as np
import pytest
from clipworks.sources.tables import TableCollection
from clipworks.sources.weights import load_weights


def test_load_weights_error_lists_missing_weights(spark, awkward_dir):
    with pytest.raises(ValueError, match=r"other\.out\.w, other\.out\.b"):
        load_weights(
            TableCollection(spark, awkward_dir)["model_weights"],
            ["pool.out", "other.out"],
        )
