import os

import pytest

from claimflow.__main__ import main


def test_cli_rejects_unknown_job(tables_small):
    with pytest.raises(SystemExit):
        main(["no_such_job", tables_small])
