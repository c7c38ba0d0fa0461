import sys

from lateline.cli import main

sys.exit(main())
