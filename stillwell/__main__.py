from stillwell.cli import main

main()
