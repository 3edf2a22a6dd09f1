from cabtrace.cli import main

raise SystemExit(main())
