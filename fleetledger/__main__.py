import sys

from fleetledger.cli import main

sys.exit(main())
