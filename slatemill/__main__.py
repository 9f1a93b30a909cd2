from slatemill.cli import main

raise SystemExit(main())
