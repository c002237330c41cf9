import sys

from riskloom.cli import main

sys.exit(main())
