import sys

from rillflow.cli import main

sys.exit(main())
