import sys

from salesmart.cli import main

sys.exit(main())
