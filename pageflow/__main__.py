import sys

from pageflow.cli import main

sys.exit(main())
