from postsignal.cli import main

main()
