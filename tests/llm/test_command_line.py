import pytest

from landlattice.__main__ import main
from landlattice.llm.__main__ import JOBS


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"], jobs=JOBS)
    assert set(JOBS) < set(capsys.readouterr().out.split())
