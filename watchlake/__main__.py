from watchlake.cli import main

main()
