from bassin.cli import main

raise SystemExit(main())
