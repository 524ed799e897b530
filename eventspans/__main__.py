from eventspans.cli import main

raise SystemExit(main())
