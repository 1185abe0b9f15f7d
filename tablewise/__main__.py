"""``python -m tablewise JOB DATA_DIR``"""

from tablewise.cli import main

main()
