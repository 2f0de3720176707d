import sys

from panelmend.cli import main

sys.exit(main())
