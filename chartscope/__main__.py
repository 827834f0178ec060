import sys

from chartscope.cli import main

sys.exit(main())
