import sys

from rosterline.cli import main

sys.exit(main())
